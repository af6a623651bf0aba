"""Number rows 1..N in a total order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted on the order keys instead;
each row's number is its partition's offset (from per-partition counts, one
row per partition) plus its place within the partition. The sorted rows are
checkpointed first so the counts and the numbering see one and the same
partitioning, also after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import checkpoint_root

_PART, _MID, _POS = "_ord_part", "_ord_mid", "_ord_pos"


def ordinal(df: DataFrame, order: Sequence[Column], name: str = "rank",
            partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: 1..N in ``order`` (a total order), restarting per
    ``partition_by`` group when given."""
    checkpoint_root(df.sparkSession)
    keys = [F.col(c).asc() for c in partition_by] + list(order)
    tagged = (df.repartitionByRange(*keys)
                .sortWithinPartitions(*keys)
                .withColumn(_PART, F.spark_partition_id())
                .withColumn(_MID, F.monotonically_increasing_id())
                .checkpoint(eager=True))
    local = F.col(_MID) - F.shiftleft(F.col(_PART).cast("long"), 33)
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = (tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_off", F.coalesce(F.sum("_n").over(
                   Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
               .select(_PART, "_off"))
    numbered = (tagged.join(F.broadcast(offsets), _PART)
                .withColumn(_POS, F.col("_off") + local + 1)
                .drop("_off", _MID))
    if partition_by:
        # Rows meet their group's start by group and partition: by group alone, a join
        # could move a whole group to one task.
        pieces = numbered.groupBy(_PART, *partition_by).agg(F.min(_POS).alias("_first"))
        starts = pieces.groupBy(*partition_by).agg(F.min("_first").alias("_start"))
        numbered = (numbered.join(pieces.drop("_first").join(starts, list(partition_by)), [_PART, *partition_by])
                    .withColumn(_POS, F.col(_POS) - F.col("_start") + 1)
                    .select(*partition_by, *[c for c in df.columns if c not in partition_by], _POS))
    return numbered.drop(_PART).withColumnRenamed(_POS, name)
