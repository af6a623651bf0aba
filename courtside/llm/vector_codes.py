"""Compresses vectors to short codes: each part of a vector becomes its nearest codebook entry.

Codebooks are fitted by rounds of assigning parts and averaging them, all in whole
numbers, so that the result is the same however the rows are partitioned. Most
parts keep their entry in a round, and bounds show it without comparing them with
all entries: every part carries its closest other entries with ordered lower
bounds on their distances, and one outer bound for all the rest. When entries
move, bounds shrink by as much. Only parts whose bounds leave doubt are measured
again, in whole numbers. How many entries a part carries adapts to how many were
looked at. This state lies beside the vectors in a table that each round rewrites.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.llm.frames import join_per_key, scratch_table, stored
from courtside.sources.store import remove_tree

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: A component x becomes the whole number floor(SCALE * x).
SCALE = 4096
#: Rounding of bounds is far below this, and distances in doubt differ by less.
MARGIN = 0.01
#: Bounds that fewer parts than these look at are given up.
RARELY = 0.05

HELD = [T.StructField(name, T.BinaryType()) for name in ("parts", "codes", "near", "low", "outer")]
FOUND = [*HELD, T.StructField("error", T.LongType()), T.StructField("sums", T.ArrayType(T.LongType()))]


@dataclass
class Bounds:
    """What the parts at one position know of their codebook: one row per vector."""

    code: np.ndarray
    near: np.ndarray
    low: np.ndarray
    outer: np.ndarray

    @classmethod
    def unknown(cls, n: int, carried: int) -> Bounds:
        return cls(np.zeros(n, np.uint8), np.zeros((n, carried), np.uint8), np.full((n, carried), np.inf), np.full(n, -np.inf))

    def keep(self, carried: int) -> Bounds:
        """With fewer entries carried; the outer bound covers those given up."""
        if carried < self.near.shape[1]:
            self.outer = np.minimum(self.outer, self.low[:, carried:].min(1))
            self.near, self.low = self.near[:, :carried], self.low[:, :carried]
        return self


def _squares(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of each row of ``x`` to its entries, exact."""
    return np.square(x[:, None] - entries).sum(-1)


def assign(x: np.ndarray, entries: np.ndarray, held: Bounds, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Brings ``held`` up to date after the entries ``moved`` by these distances.

    Returns the squared distance of each row to its nearest entry (of equally near
    ones the first), and how many carried entries it had to look at; one more than
    it carries means all entries.
    """
    carried = held.near.shape[1]
    best = _squares(x, entries[held.code][:, None])[:, 0]
    held.low = held.low - moved[held.near]
    held.outer = held.outer - moved.max(initial=0)
    order = np.argsort(held.low, 1, kind="stable")
    held.near, held.low = np.take_along_axis(held.near, order, 1), np.take_along_axis(held.low, order, 1)
    looked = (held.low <= np.sqrt(best)[:, None] + MARGIN).sum(1)

    some = np.flatnonzero(looked)
    if len(some):
        options = np.concatenate((held.code[some, None], held.near[some]), 1)
        squares = _squares(x[some], entries[options])
        order = np.lexsort((options, squares), axis=-1)
        options, squares = np.take_along_axis(options, order, 1), np.take_along_axis(squares, order, 1)
        held.code[some], best[some] = options[:, 0], squares[:, 0]
        held.near[some], held.low[some] = options[:, 1:], np.sqrt(squares[:, 1:])

    every = np.flatnonzero(held.outer <= np.sqrt(best) + MARGIN)
    if len(every):
        squares = _squares(x[every], entries[None])
        order = np.argsort(squares, 1, kind="stable")
        squares = np.take_along_axis(squares, order, 1)
        held.code[every], best[every] = order[:, 0], squares[:, 0]
        held.near[every], held.low[every] = order[:, 1 : carried + 1], np.sqrt(squares[:, 1 : carried + 1])
        held.outer[every] = np.sqrt(squares[:, carried + 1]) if carried + 1 < len(entries) else np.inf
        looked[every] = carried + 1
    return best, looked


def whole_numbers(vectors: pa.Array, size: int) -> np.ndarray:
    """Components as whole numbers, one row per vector of ``size`` components."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if len(values) and 4 * size * float(np.abs(values).max()) ** 2 >= 2.0**63:
        raise ValueError("vectors hold components too large for squared distances of 64 bits")
    return values.reshape(-1, size).astype(np.int32)


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value per row of an array."""
    rows = np.ascontiguousarray(rows)
    width = rows[:1].nbytes if len(rows) else 0
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows)])


def _array(column: pa.Array, kind: type, *shape: int) -> np.ndarray:
    """What ``_binary`` made of an array; every value holds ``shape`` numbers."""
    width = np.dtype(kind).itemsize * int(np.prod(shape))
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[column.offset * width :][: len(column) * width]
    return data.view(kind).reshape(len(column), *shape).copy()


def _down(bounds: np.ndarray) -> np.ndarray:
    """Lower bounds in half the space, never higher than they were."""
    return np.nextafter(bounds.astype(np.float32), np.float32(-np.inf))


def _one_round(batches: Iterator[pa.RecordBatch], schema: pa.Schema, books: np.ndarray, moved: np.ndarray, before: int, carried: int) -> Iterator[pa.RecordBatch]:
    """Assigns the parts of every vector anew.

    The last row has no vector but ``sums``: per part and entry the sum and number
    of its parts, then how many parts looked at 0, 1, ... entries.
    """
    parts, entries, width = books.shape
    sums = np.zeros((parts, entries, width + 1), np.int64)
    depths = np.zeros(ENTRIES + 1, np.int64)
    for batch in batches:
        columns = dict(zip(batch.schema.names, batch.columns))
        n = len(batch)
        if "vector" in columns:
            x = whole_numbers(columns.pop("vector"), parts * width).reshape(n, parts, width)
            held = [Bounds.unknown(n, carried) for _ in range(parts)]
        else:
            x = _array(columns["parts"], np.int32, parts, width)
            state = zip(*(np.moveaxis(_array(columns[c], kind, parts, *shape), 1, 0) for c, kind, shape in (
                ("codes", np.uint8, ()), ("near", np.uint8, (before,)), ("low", np.float32, (before,)), ("outer", np.float32, ()))))
            held = [Bounds(*part).keep(carried) for part in state]
        error = np.zeros(n, np.int64)
        # Doubles hold whole numbers below 2**53 exactly and are faster.
        peak = max(int(np.abs(x).max(initial=0)), int(np.abs(books).max(initial=0)))
        kind = np.float64 if 4 * width * peak**2 < 1 << 53 else np.int64
        for k in range(parts):
            best, looked = assign(x[:, k].astype(kind), books[k].astype(kind), held[k], moved[k])
            error += best.astype(np.int64)
            depths += np.bincount(looked, minlength=len(depths))
            order = np.argsort(held[k].code, kind="stable")
            used, first = np.unique(held[k].code[order], return_index=True)
            if n:
                sums[k, used, :width] += np.add.reduceat(x[order, k].astype(np.int64), first)
                sums[k, used, width] += np.diff([*first, n])
        state = {
            "parts": _binary(x),
            "codes": _binary(np.stack([h.code for h in held], 1)),
            "near": _binary(np.stack([h.near for h in held], 1)),
            "low": _binary(_down(np.stack([h.low for h in held], 1))),
            "outer": _binary(_down(np.stack([h.outer for h in held], 1))),
            "error": pa.array(error),
            "sums": pa.nulls(n, pa.list_(pa.int64())),
        }
        yield pa.RecordBatch.from_arrays([{**columns, **state}[f.name].cast(f.type) for f in schema], schema=schema)
    totals = pa.array([np.concatenate((sums.ravel(), depths)).tolist()], pa.list_(pa.int64()))
    yield pa.RecordBatch.from_arrays([totals.cast(f.type) if f.name == "sums" else pa.nulls(1, f.type) for f in schema], schema=schema)


def _totals(state: DataFrame) -> np.ndarray:
    """The sums of all tasks; their number depends on the codebooks alone."""
    sums = state.where("sums IS NOT NULL").select(F.posexplode("sums").alias("at", "value"))
    rows = sums.groupBy("at").agg(F.sum("value").alias("value")).collect()
    return np.array([row["value"] for row in sorted(rows)], np.int64)


def compress_vectors(vectors: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Per vector ``vec_id``, ``label``, ``code`` (one byte per part) and ``error``; and the codebooks.

    The codebooks are an array of part, entry and component. They start from the
    vectors with the smallest ids; of rows that repeat an id, from the smallest
    vectors. ``error`` is the squared distance between a vector in whole numbers
    and its entries. Left out are null vectors and those with null or non-finite
    components. Vectors of another length than the first one's have a null code
    and error. Repeated rows count as often as they occur. Components of 10,000
    and more may raise an error, as their distances can exceed 64 bits.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    kept = kept.where(F.col("vector").isNotNull() & finite)
    by_id = F.col("vec_id").asc_nulls_last()
    first = kept.orderBy(by_id, "vector").select(F.size("vector").alias("n")).first()
    size = first["n"] if first else 0
    if size % PARTS:
        raise ValueError(f"vectors of {size} components cannot be cut into {PARTS} equal parts")
    alike = kept.where(F.size("vector") == size)
    seeds = [row["vector"] for row in alike.orderBy(by_id, "vector").limit(ENTRIES).collect()]
    books = whole_numbers(pa.array(seeds, pa.list_(pa.float64())), size).reshape(-1, PARTS, size // PARTS) if size else np.zeros((0, PARTS, 0))
    books = np.moveaxis(books, 1, 0).astype(np.int64)
    nothing = F.lit(None)
    other = kept.where(F.size("vector") != size).select("vec_id", "label", nothing.cast("binary").alias("code"), nothing.cast("long").alias("error"))
    if not books.size:
        unplaced = kept.select("vec_id", "label", nothing.cast("binary").alias("code"), nothing.cast("long").alias("error"))
        return unplaced, books

    own = alike.schema.fields[:2]
    schema = T.StructType([*own, *FOUND])
    arrow = to_arrow_schema(schema)
    most = books.shape[1] - 1
    state, path = alike, None
    moved = np.zeros(books.shape[:2])
    before = carried = min(max(ENTRIES // 4, 1), most)
    for k in range(ROUNDS + 1):
        def one_round(batches, books=books, moved=moved, before=before, carried=carried):
            return _one_round(batches, arrow, books, moved, before, carried)

        done, last = state.mapInArrow(one_round, schema), path
        if k == ROUNDS:
            codes = stored(done.where("sums IS NULL").select("vec_id", "label", F.col("codes").alias("code"), "error"), "vector-codes")
            remove_tree(vectors.sparkSession, last)
            return codes.unionByName(other), books
        table, path = scratch_table(done, "vector-bounds")
        if last:
            remove_tree(vectors.sparkSession, last)
        totals = _totals(table)
        depths, sums = totals[-ENTRIES - 1 :], totals[: -ENTRIES - 1].reshape(*books.shape[:2], -1)
        counts = sums[:, :, -1:]
        moving = np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), books)
        moved, books = np.sqrt(np.square((moving - books).astype(float)).sum(-1)), moving
        state = table.where("sums IS NULL").drop("error", "sums")
        before = carried
        if k:  # the first round looks at everything
            further = depths.sum() - np.cumsum(depths)
            enough = int(np.argmax(further <= RARELY * depths.sum()))
            carried = min(before, max(ENTRIES // 8, enough))
    raise AssertionError("unreachable")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector its code in hexadecimal digits, its error, and the error of its label as a whole."""
    codes, books = compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    per_label = codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("n_rows"))
    found = join_per_key(codes, per_label, "label")
    return found.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
