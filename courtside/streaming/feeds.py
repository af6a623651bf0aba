"""Change feeds applied to keyed tables as a stream.

The table state carries, per key, the feed position (``_seq``) of the row it
holds, so a batch only replaces a row with a newer one: the greatest seq per
key wins whatever order batches arrive in. Stored rows that no feed row has
touched carry a NULL position and lose to any feed row.

A batch writes only its own latest row per key. Readers merge these changes
with the last full copy of the table, which is renewed every ``COPY_EVERY``
batches, so the cost of a batch follows from what it holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import ranking as rk
from courtside.operators.upsert import latest_by_key
from courtside.schemas import GAME_FEED, TEAM_FEED
from courtside.session import scratch_path
from courtside.sources.store import TableStore, stored_bytes
from courtside.sources.tables import read_table, table_path

SEQ = "_seq"
# Batches between full copies of a streamed table: a read merges at most twice as many.
COPY_EVERY = 64
# What a batch may take of a feed at least, if that much has landed.
BATCH_BYTES = 64 << 20


def read_feed_stream(spark: SparkSession, source: str, schema, files_per_batch: int = 1,
                     bytes_per_batch: int | None = None) -> DataFrame:
    """A landed feed folder (or glob) as a stream of rows.

    Batches hold so many files or, given ``bytes_per_batch``, files of about that size together.
    """
    reader = spark.readStream.schema(schema)
    reader = (reader.option("maxFilesPerTrigger", files_per_batch) if bytes_per_batch is None
              else reader.option("maxBytesPerTrigger", bytes_per_batch))
    return reader.parquet(source)


def batch_bytes(spark: SparkSession, data_dir: str, table: str) -> int:
    """How much of a feed one batch takes: as much as the stored ``table`` it changes.

    A batch may go over the whole table. With smaller ones the work would grow with the
    number of files times the size of the table.
    """
    return max(BATCH_BYTES, stored_bytes(spark, table_path(data_dir, table)))


def state_at(store: TableStore, name: str, version: int, base: DataFrame) -> DataFrame:
    """Version ``version`` of a state table; version 0 is ``base`` itself
    unless a version 0 was written, so starting a stream copies nothing."""
    if version == 0 and not store.has_version(name, 0):
        return base
    return store.read_version(name, version)


def write_changes(store: TableStore, name: str, batch: DataFrame, version: int, base: DataFrame,
                  key: str, order: str = SEQ, copy_every: int = COPY_EVERY) -> None:
    """Write the batch's latest row per key as changes ``version`` of table ``name``.

    Before the first batch after every ``copy_every``, the table so far is copied in full.
    """
    before = version - 1
    if before and before % copy_every == 0 and not store.has_version(f"{name}_full", before):
        store.write(f"{name}_full", table_at(store, name, before, base, key, order, copy_every),
                    before)
    store.write(name, latest_by_key(batch, key, base.columns, order), version)


def table_at(store: TableStore, name: str, version: int, base: DataFrame, key: str,
             order: str = SEQ, copy_every: int = COPY_EVERY) -> DataFrame:
    """Table ``name`` after changes 1 to ``version``; before any, it is ``base``."""
    copied = version - version % copy_every
    while copied and not store.has_version(f"{name}_full", copied):
        copied -= copy_every
    state = store.read_version(f"{name}_full", copied) if copied else base
    if copied == version:
        return state
    changes = store.read_version(name, copied + 1, version)
    if version - copied > 1:  # one version alone holds a key once
        changes = latest_by_key(changes, key, base.columns, order)
    return merge_newer(state, changes, key, order)


def initial_state(stored: DataFrame, order: str = SEQ, order_type: str = "long") -> DataFrame:
    """A keyed state table before any batch: the stored rows, no feed position."""
    return stored.withColumn(order, F.lit(None).cast(order_type))


def merge_newer(state: DataFrame, latest: DataFrame, key: str, order: str = SEQ) -> DataFrame:
    """``state`` with the rows of ``latest``, one per key, that are newer (greater ``order``)
    than the state's row for their key, or whose key it lacks.

    One full join does both, so each side is moved once.
    """
    values = [c for c in state.columns if c != key]
    changed = latest.select(key, F.lit(True).alias("_changed"), *[F.col(c).alias(f"_new_{c}") for c in values])
    newer = F.col("_changed") & (F.col(order).isNull() | (F.col(f"_new_{order}") > F.col(order)))
    merged = {c: F.when(newer, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in values}
    return state.join(changed, key, "full").select(*[merged.get(c, c) for c in state.columns])


def apply_feed_batch(store: TableStore, name: str, batch: DataFrame, batch_id: int,
                     base: DataFrame,
                     usable: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Apply one micro-batch of feed rows to state table ``name``.

    Batch ``b`` writes changes ``b + 1`` together with its set-aside rows and
    the newest change time applied; a replay is a no-op.
    """
    if store.has_version(name, batch_id + 1):
        return
    rows = batch.withColumnRenamed("seq", SEQ)
    keep = rows.where(F.col("id").isNotNull())
    if usable is None:
        set_aside = rows.where(F.col("id").isNull() | F.col(SEQ).isNull())
    else:
        keep = usable(keep)
        set_aside = rows.join(keep.select(SEQ), SEQ, "left_anti")
    store.write(f"{name}_set_aside", set_aside, batch_id + 1)
    store.write(f"{name}_progress", keep.agg(
        F.lit(batch_id).alias("batch_id"), F.max("timestamp").alias("newest_applied")),
        batch_id + 1)
    write_changes(store, name, keep, batch_id + 1, base, "id")


def known_teams_only(teams: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Keep feed rows whose non-null team ids all name stored teams."""
    ids = teams.select("id").distinct()

    def keep(rows: DataFrame) -> DataFrame:
        home = ids.select(F.col("id").alias("home_team_id"), F.lit(True).alias("_h"))
        away = ids.select(F.col("id").alias("away_team_id"), F.lit(True).alias("_a"))
        joined = rows.join(home, "home_team_id", "left").join(away, "away_team_id", "left")
        ok = ((F.col("home_team_id").isNull() | F.col("_h").isNotNull())
              & (F.col("away_team_id").isNull() | F.col("_a").isNotNull()))
        return joined.where(ok).drop("_h", "_a")

    return keep


def run_stream(stream: DataFrame, on_batch, checkpoint: str, once: bool = True):
    """Run ``on_batch`` over the stream; with ``once``, drain what has landed and stop."""
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(
        processingTime="10 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def current_table(store: TableStore, name: str, stored: DataFrame) -> DataFrame:
    """The streamed table after its last committed batch; before any, ``stored``."""
    version = store.current_version(name) or 0
    return table_at(store, name, version, initial_state(stored), "id").drop(SEQ)


def stream_feed_into(store: TableStore, name: str, stream: DataFrame, stored: DataFrame,
                     checkpoint: str,
                     usable: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Apply a whole feed stream to ``name`` and return the table after it."""
    base = initial_state(stored)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        apply_feed_batch(store, name, batch, batch_id, base, usable)

    run_stream(stream, on_batch, checkpoint)
    return current_table(store, name, stored)


def _source(data_dir: str, table: str) -> str:
    # A landed feed is a folder of Parquet files; the glob also accepts a
    # single file named after the table.
    return f"{data_dir.rstrip('/')}/{table}*.parquet"


def job_folder(spark: SparkSession, job: str, tables_dir: str | None) -> str:
    """The folder of one job's tables and progress: its own in ``tables_dir``, or a fresh one."""
    return f"{tables_dir.rstrip('/')}/{job}" if tables_dir else scratch_path(spark, job)


def stream_team_feed(spark: SparkSession, data_dir: str, tables_dir: str | None = None
                     ) -> DataFrame:
    """Apply the team feed, read as a stream, to the stored teams.

    Given ``tables_dir``, the tables and the stream's progress stay there, and the
    next run goes on from them. The same holds for the other streaming jobs.
    """
    root = job_folder(spark, "stream-team-feed", tables_dir)
    store = TableStore(spark, f"{root}/tables")
    stream = read_feed_stream(spark, _source(data_dir, "team_feed"), TEAM_FEED,
                              bytes_per_batch=batch_bytes(spark, data_dir, "teams"))
    return stream_feed_into(store, "teams", stream, read_table(spark, data_dir, "teams"),
                            f"{root}/checkpoint")


def stream_game_feed(spark: SparkSession, data_dir: str, tables_dir: str | None = None
                     ) -> DataFrame:
    """Apply the game feed, read as a stream, to the stored games; rows with
    unknown teams are set aside."""
    root = job_folder(spark, "stream-game-feed", tables_dir)
    store = TableStore(spark, f"{root}/tables")
    teams = read_table(spark, data_dir, "teams")
    stream = read_feed_stream(spark, _source(data_dir, "game_feed"), GAME_FEED,
                              bytes_per_batch=batch_bytes(spark, data_dir, "games"))
    return stream_feed_into(store, "games", stream, read_table(spark, data_dir, "games"),
                            f"{root}/checkpoint",
                            usable=known_teams_only(teams))


def stream_ranking_into(store: TableStore, stream: DataFrame, teams: DataFrame,
                        games: DataFrame, checkpoint: str) -> DataFrame:
    """Per batch: upsert the feed into games, then rank over all games so far."""
    base = initial_state(games)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if store.has_version("ranking", batch_id + 1):
            return
        apply_feed_batch(store, "games", batch, batch_id, base)
        ranking = rk.power_ranking(teams, table_at(store, "games", batch_id + 1, base, "id").drop(SEQ))
        store.write("ranking", ranking, batch_id + 1)

    run_stream(stream, on_batch, checkpoint)
    if store.current_version("ranking") is None:
        store.write("ranking", rk.power_ranking(teams, current_table(store, "games", games)), 0)
    return store.read("ranking")


def stream_ranking_refresh(spark: SparkSession, data_dir: str, tables_dir: str | None = None
                           ) -> DataFrame:
    """Keep the power ranking current while the game feed streams in."""
    root = job_folder(spark, "stream-ranking-refresh", tables_dir)
    store = TableStore(spark, f"{root}/tables")
    stream = read_feed_stream(spark, _source(data_dir, "game_feed"), GAME_FEED,
                              bytes_per_batch=batch_bytes(spark, data_dir, "games"))
    return stream_ranking_into(store, stream, read_table(spark, data_dir, "teams"),
                               read_table(spark, data_dir, "games"), f"{root}/checkpoint")
