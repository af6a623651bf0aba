"""Change-feed analysis: repeated deliveries, late records, cursor selection.

Feed rows carry a feed position ``seq``; rows sharing a seq are identical
copies of one record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import checkpoint_root

# Rows per block of a running value: a block's window holds at
# most this many distinct positions, whatever the feed's size.
PREFIX_BLOCK = 1 << 16


def distinct_positions(feed: DataFrame) -> DataFrame:
    """One row per seq (copies of a record count once)."""
    return feed.dropDuplicates(["seq"])


def repeated_deliveries(feed: DataFrame, feed_name: str) -> DataFrame:
    """Per seq delivered on more than one row: copies and the record's id."""
    return (feed.groupBy("seq")
            .agg(F.count(F.lit(1)).alias("copies"), F.max("id").alias("id"))
            .where(F.col("copies") > 1)
            .select(F.lit(feed_name).alias("feed"), "seq", "copies", "id"))


def prefix_before(rows: DataFrame, order: str, value: str, out: str,
                  by: Sequence[str] = (), total: bool = False,
                  block: int = PREFIX_BLOCK, levels: int = 3) -> DataFrame:
    """Add ``out``: the greatest ``value``, or the ``total``, over rows with a smaller
    ``order``; NULL where there are none. ``by`` names groups to keep apart.

    ``order`` must be an integer that is unique in its group. Rows are cut into blocks
    of ``block`` order values. A window inside each block gives the running value;
    that of all earlier blocks is found in the same way over one stored row per
    block, in blocks of blocks. With three levels of 65,536 every integer up to
    2^48 falls into one block at the top. No group has to fit into one task.
    """
    by, merge = list(by), F.sum if total else F.max
    blk, top, run, carry = (f"_{name}{levels}" for name in ("blk", "top", "run", "carry"))
    with_block = rows.withColumn(blk, F.floor(F.col(order) / block) if levels else F.lit(0))
    inside = Window.partitionBy(*by, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    running = with_block.withColumn(run, merge(value).over(inside))
    if not levels:
        return running.withColumnRenamed(run, out).drop(blk)
    tops = with_block.groupBy(*by, blk).agg(merge(value).alias(top))
    if levels == 3:  # the levels above read this small table, not the rows again
        checkpoint_root(rows.sparkSession)
        tops = tops.checkpoint(eager=True)
    earlier = prefix_before(tops, blk, top, carry, by, total, block, levels - 1).select(*by, blk, carry)
    both = F.coalesce(F.col(run) + F.col(carry), run, carry) if total else F.greatest(run, carry)
    return running.join(earlier, [*by, blk]).withColumn(out, both).drop(blk, run, carry)


def late_records(game_feed: DataFrame) -> DataFrame:
    """Records whose change time is older than one delivered before them."""
    rows = distinct_positions(game_feed.select("seq", "id", "timestamp"))
    marked = prefix_before(rows, "seq", "timestamp", "newest_before")
    lag = (F.unix_micros("newest_before") - F.unix_micros("timestamp")) / F.lit(1e6)
    return (marked.where(F.col("timestamp") < F.col("newest_before"))
            .select("seq", "id", "timestamp", "newest_before",
                    lag.cast("double").alias("lag_seconds")))


def cursor_value(cursors: DataFrame, endpoint: str) -> int | None:
    """The stored cursor of one endpoint in microseconds since 1970 UTC, or None
    (absent row or NULL). A number, unlike a local time, names one instant in
    any time zone."""
    return (cursors.where(F.col("endpoint") == endpoint)
            .agg(F.unix_micros(F.max("last_timestamp")).alias("c")).first()["c"])


def advance_cursor(cursors: DataFrame, endpoint: str, newest: DataFrame) -> DataFrame:
    """``cursors`` with one endpoint moved to the greatest time in the only column
    of ``newest``, never back; other endpoints keep theirs."""
    mine = cursors.where(F.col("endpoint") == endpoint).select("last_timestamp")
    moved = (mine.union(newest).agg(F.max("last_timestamp").alias("last_timestamp"))
             .select(F.lit(endpoint).alias("endpoint"), "last_timestamp"))
    return cursors.where(F.col("endpoint") != endpoint).unionByName(moved)


def rows_since(feed: DataFrame, since: int | None) -> DataFrame:
    """Feed rows changed at or after ``since`` (microseconds since 1970 UTC), and
    rows with no change time.

    The cursor is a literal, so the comparison reaches the Parquet scan.
    """
    if since is None:
        return feed
    return feed.where(F.col("timestamp").isNull()
                      | (F.col("timestamp") >= F.timestamp_micros(F.lit(since))))


def missed_changes(games: DataFrame, usable: DataFrame, since: int | None) -> DataFrame:
    """Games that loading only ``rows_since`` leaves wrong or missing, and the row that mends each.

    ``usable`` holds the feed rows that may be loaded at all. One aggregation finds each
    game's last row and the last one taken; only where these differ can a change be
    missed, so stored games are compared for those ids alone. ``fields`` names the
    columns with a wrong value, all of them where the game is missing.
    """
    columns = sorted(c for c in games.columns if c != "id")
    row = F.struct("seq", "timestamp", *columns)
    late = F.lit(False) if since is None else F.coalesce(F.col("timestamp") < F.timestamp_micros(F.lit(since)), F.lit(False))
    last = usable.groupBy("id").agg(F.max_by(row, "seq").alias("_last"),
                                    F.max_by(row, F.when(~late, F.col("seq"))).alias("_taken"))
    passed_over = last.where(F.col("_taken").isNull() | (F.col("_last.seq") > F.col("_taken.seq")))
    stored = games.select("id", F.struct(*columns).alias("_stored"))
    taken = F.when(F.col("_taken").isNotNull(), F.struct(*[F.col(f"_taken.{c}").alias(c) for c in columns]))
    compared = passed_over.join(stored, "id", "left").withColumn("_held", F.coalesce(taken, "_stored"))
    missing = F.col("_held").isNull()
    wrong = [F.when(missing | ~F.col(f"_held.{c}").eqNullSafe(F.col(f"_last.{c}")), F.lit(c)) for c in columns]
    return (compared.select("id", "_last.seq", "_last.timestamp", missing.alias("missing"),
                            F.array_compact(F.array(*wrong)).alias("fields"))
            .where(F.size("fields") > 0))
