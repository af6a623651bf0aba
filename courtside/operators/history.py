"""Versions of a keyed record over time, found by comparing each record with the one before.

Every record of a change feed states the whole row. A record that says what the one
before it said starts no version. The record before, the number of a version and the
start of the next one are running values per key in blocks of the feed, so that a key
with a large part of the feed spreads over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.feeds import distinct_positions, prefix_before
from courtside.session import checkpoint_root

#: Place of a stored row, ahead of every position in a feed.
BEFORE_FEED = -(1 << 47)


def record_versions(stored: DataFrame, feed: DataFrame, key: str = "id") -> DataFrame:
    """Per version of each key: ``version`` from 1, its columns, ``valid_from`` and ``valid_to``.

    A stored row comes before the feed, which is ordered by ``seq``; ``valid_from`` is
    the ``fetched_at`` of the record that started a version, NULL for a stored row.
    Rows that repeat a ``seq`` count once; those without a key are left out.
    """
    checkpoint_root(stored.sparkSession)
    said = F.struct(*[c for c in stored.columns if c != key]).alias("said")
    records = stored.select(key, F.lit(BEFORE_FEED).alias("seq"), F.lit(None).cast("timestamp").alias("valid_from"), said).unionByName(
        distinct_positions(feed).select(key, "seq", F.col("fetched_at").alias("valid_from"), said))
    records = records.where(F.col(key).isNotNull()).withColumn("_record", F.struct("seq", "said"))
    records = prefix_before(records, "seq", "_record", "_last", by=[key])
    starts = records.where(F.col("_last").isNull() | ~F.col("said").eqNullSafe(F.col("_last.said")))
    starts = starts.select(key, "seq", "valid_from", "said", F.lit(1).alias("_one"), (-F.col("seq")).alias("_back"),
                           F.struct((-F.col("seq")).alias("_back"), "valid_from").alias("_start")).checkpoint(eager=True)
    numbered = prefix_before(starts, "seq", "_one", "_earlier", by=[key], total=True)
    numbered = prefix_before(numbered, "_back", "_start", "_next", by=[key])
    version = (F.coalesce("_earlier", F.lit(0)) + 1).cast("int")
    return numbered.select(key, version.alias("version"), "said.*", "valid_from", F.col("_next.valid_from").alias("valid_to"))


def month_of(time: Column) -> Column:
    """First day of the month of an instant in UTC."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int")), "month")


def in_force_by_month(rows: DataFrame, versions: DataFrame, columns: list[str], key: str = "team_id") -> DataFrame:
    """``rows`` (with ``month``) and the ``version`` and ``columns`` their key had at the month's end.

    That is the highest version that started before the next month. Each key first
    keeps one version per month in which any started, so that joining on the key
    brings a short list, whatever the number of versions.
    """
    held = F.struct("version", *columns)
    newest = versions.groupBy(F.col("id").alias(key), month_of(F.col("valid_from")).alias("_since")).agg(F.max(held).alias("_v"))
    known = newest.groupBy(key).agg(F.collect_list(F.struct("_since", "_v")).alias("_known"))
    started = F.filter("_known", lambda k: k["_since"].isNull() | (k["_since"] <= F.col("month")))
    in_force = F.array_max(F.transform(started, lambda k: k["_v"]))
    return rows.join(known, key, "left").withColumn("_v", in_force).select(*rows.columns, "_v.*")
