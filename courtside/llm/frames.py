"""Shared steps of the corpus operators: text functions and stored intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from courtside.session import scratch_path

#: Bytes of text that a text function gets at once.
SLICE_BYTES = 1_000_000


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``limit`` bytes of text at most.

    A row is never cut: a longer text is a range of its own.
    """
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes.astype(np.int64) + 8) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(column)]
    return ((low, high) for low, high in zip(cuts, cuts[1:]) if high > low)


def text_function(process: Callable[..., list | pa.Array], returns: T.DataType, limit: int = SLICE_BYTES) -> Callable:
    """A column function that hands lists of texts to ``process``.

    Only the columns it is called with leave the JVM. ``process`` gets one list
    per column and returns one value per row. Rows come in slices of about
    ``limit`` bytes of text.
    """
    kind = to_arrow_type(returns)

    def run(*columns: pa.Array) -> pa.Array:
        parts = []
        for low, high in slices(columns[0], limit):
            out = process(*(c.slice(low, high - low).to_pylist() for c in columns))
            parts.append(out if isinstance(out, pa.Array) else pa.array(out, kind))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    @F.arrow_udf(returnType=returns)
    def one(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield run(batch)

    @F.arrow_udf(returnType=returns)
    def several(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            yield run(*batch)

    def column(*names: str):
        # Declared non-deterministic so that the optimizer never runs it twice for one row.
        function = (one if len(names) == 1 else several).asNondeterministic()
        return function(*(F.col(n) for n in names))

    return column


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def scratch_table(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Writes a table to the shared scratch folder and reads it back; also returns its path."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes a table to the shared scratch folder and reads it back.

    Later steps read the files instead of repeating the work, also after an
    executor is lost.
    """
    return scratch_table(df, purpose)[0]


#: So many keys with the most rows are joined by broadcast; any other key has less than a hundredth.
BUSY_KEYS = 100


def join_per_key(df: DataFrame, per_key: DataFrame, key: str) -> DataFrame:
    """``df`` with the columns of ``per_key``: one row per value of ``key``, null included.

    ``n_rows`` in ``per_key`` says how many rows of ``df`` have the key; it is not
    returned. Rows of busy keys never meet in one task.
    """
    values = [c for c in per_key.columns if c not in (key, "n_rows")]
    busy = per_key.orderBy(F.desc("n_rows"), key).limit(BUSY_KEYS)
    busy = stored(busy.select(F.col(key).alias("_busy_key"), F.struct(*values).alias("_busy")), "busy-keys")
    joined = df.join(F.broadcast(busy), F.col(key).eqNullSafe(F.col("_busy_key")), "left")
    others = per_key.join(F.broadcast(busy), F.col(key).eqNullSafe(F.col("_busy_key")), "left_anti")
    if others.isEmpty():
        return joined.select(*df.columns, "_busy.*")
    others = others.select(F.col(key).alias("_key"), F.lit(0).alias("_part"), F.struct(*values).alias("_other"))
    # Rows that are served go to many parts, in which nothing is joined to them.
    served = F.when(F.col("_busy").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64(*df.columns), F.lit(1 << 20)).cast("int"))
    joined = joined.withColumn("_at", served).join(others, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_at") == F.col("_part")), "left")
    return joined.withColumn("_found", F.coalesce("_busy", "_other")).select(*df.columns, "_found.*")
