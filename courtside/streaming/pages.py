"""Landed game pages loaded as a stream, one complete fetch at a time.

A fetch is complete once its end page (the first JSON array shorter than a
full page) and every lower page have landed. Pages of unfinished fetches are
held in a state table across batches; a complete fetch loads once, by the
page-load rules, in whatever batch completes it, and later copies of its
pages are ignored. The games state keeps each row's fetch order (landing
time, fetch, page, position), so a fetch completed late never overrides a
newer record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.feeds import advance_cursor
from courtside.operators.loading import RECORD_ORDER, check_game_records
from courtside.schemas import CURSORS, FEED_PAGES
from courtside.sources import pages as pg
from courtside.sources.store import TableStore
from courtside.sources.tables import read_table
from courtside.streaming.feeds import (
    batch_bytes, initial_state, job_folder, read_feed_stream, run_stream, state_at, table_at,
    write_changes,
)

ORDER = "_order"
ORDER_TYPE = "struct<fetched_at:timestamp,fetch_id:bigint,page:int,position:int>"
PAGE_COLUMNS = FEED_PAGES.fieldNames()


def complete_fetches(pages: DataFrame, per_page: int = pg.PER_PAGE) -> DataFrame:
    """fetch_id of fetches whose end page and all lower pages are present."""
    flags = pg.classify(pages.select("fetch_id", "page", "body"))
    ends = flags.groupBy("fetch_id").agg(
        F.min(F.when(F.col("ok") & (F.col("n_records") < per_page), F.col("page")))
        .alias("end_page"))
    upto = (flags.select("fetch_id", "page").join(ends, "fetch_id")
            .where(F.col("page") <= F.col("end_page"))
            .groupBy("fetch_id", "end_page").agg(F.count(F.lit(1)).alias("_n")))
    return upto.where(F.col("_n") == F.col("end_page")).select("fetch_id")


def apply_pages_batch(store: TableStore, batch: DataFrame, batch_id: int,
                      teams: DataFrame, base: dict[str, DataFrame]) -> None:
    """Hold new pages, load the fetches they complete, keep the rest pending.

    The batch's candidate pages and its checked records are each
    checkpointed once and reused by every write of the batch. The games
    table and then the games cursor are written last; the cursor's version
    marks the batch as committed, and every write is skipped when its
    version already exists, so a replay after a partial failure completes it.
    """
    if store.has_version("cursors", batch_id + 1):
        return
    loaded = table_at(store, "loaded_fetches", batch_id, base["loaded_fetches"], "fetch_id",
                      "batch_id").select("fetch_id")
    landed = (batch.where(F.col("endpoint") == "games").select(*PAGE_COLUMNS)
              .unionByName(state_at(store, "pending_pages", batch_id, base["pending_pages"])))
    pages = (pg.distinct_pages(landed).join(loaded, "fetch_id", "left_anti")
             .checkpoint(eager=True))
    done = complete_fetches(pages).checkpoint(eager=True)
    ready = pages.join(done, "fetch_id", "left_semi")
    records = pg.read_paged_json(ready, with_variant=True)
    checked = (check_game_records(records, teams).withColumn(ORDER, F.struct(*RECORD_ORDER))
               .checkpoint(eager=True))
    store.write("pending_pages", pages.join(done, "fetch_id", "left_anti"), batch_id + 1)
    write_changes(store, "loaded_fetches", done.withColumn("batch_id", F.lit(batch_id).cast("long")),
                  batch_id + 1, base["loaded_fetches"], "fetch_id", "batch_id")
    quarantine = checked.where(~F.col("valid")).select(
        "fetch_id", "page", "position", "record", "reasons").unionByName(
        pg.quarantined_pages(ready).select(
            "fetch_id", "page", F.lit(None).cast("int").alias("position"),
            F.lit(None).cast("string").alias("record"), F.array("reason").alias("reasons")))
    store.write("quarantine", quarantine, batch_id + 1)
    store.write("progress", checked.agg(
        F.lit(batch_id).alias("batch_id"), F.count(F.lit(1)).alias("records"),
        F.max("record_time").alias("newest_change")), batch_id + 1)
    write_changes(store, "games", checked.where("valid"), batch_id + 1, base["games"], "id", ORDER)
    # The cursor moves after the games write; it is the batch's last write.
    cursors = state_at(store, "cursors", batch_id, base["cursors"])
    store.write("cursors", advance_cursor(cursors, "games", checked.select("record_time")),
                batch_id + 1)


def stream_pages_into(store: TableStore, stream: DataFrame, games: DataFrame,
                      teams: DataFrame, checkpoint: str,
                      cursors: DataFrame | None = None) -> DataFrame:
    """Load game pages from ``stream`` into the store's games; returns the
    games table after the stream has drained."""
    spark = games.sparkSession
    base = {"games": initial_state(games, ORDER, ORDER_TYPE),
            "pending_pages": spark.createDataFrame([], FEED_PAGES),
            "loaded_fetches": spark.createDataFrame([], "fetch_id bigint, batch_id bigint"),
            "cursors": cursors if cursors is not None else spark.createDataFrame([], CURSORS)}

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        apply_pages_batch(store, batch, batch_id, teams, base)

    run_stream(stream, on_batch, checkpoint)
    return table_at(store, "games", store.current_version("games") or 0, base["games"], "id",
                    ORDER).drop(ORDER)


def read_pages_stream(spark: SparkSession, source: str, files_per_batch: int = 1,
                      bytes_per_batch: int | None = None) -> DataFrame:
    return read_feed_stream(spark, source, FEED_PAGES, files_per_batch, bytes_per_batch)


def stream_game_pages(spark: SparkSession, data_dir: str, tables_dir: str | None = None
                      ) -> DataFrame:
    """Ingest game pages as their files land; equals the batch load of complete fetches."""
    root = job_folder(spark, "stream-game-pages", tables_dir)
    store = TableStore(spark, f"{root}/tables")
    stream = read_pages_stream(spark, f"{data_dir.rstrip('/')}/feed_pages*.parquet",
                               bytes_per_batch=batch_bytes(spark, data_dir, "games"))
    return stream_pages_into(store, stream, read_table(spark, data_dir, "games"),
                             read_table(spark, data_dir, "teams"), f"{root}/checkpoint",
                             cursors=read_table(spark, data_dir, "cursors"))
