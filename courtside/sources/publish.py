"""Publish rows as the paged JSON feed the ingest reads.

Rows are numbered in order (a distributed numbering, no single-task
window), grouped into pages of ``per_page`` (each page gathers at most
``per_page`` records), and each page becomes one JSON array. When the row
count is a multiple of ``per_page`` (zero included), a final empty page
marks the end, so the last page is always short.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.feeds import distinct_positions
from courtside.operators.ordinal import ordinal
from courtside.schemas import FEED_PAGES, SCHEMAS
from courtside.sources.pages import PER_PAGE

GAME_FIELDS = ["id", "game_date", "home_team_id", "away_team_id", "home_team_score",
               "away_team_score"]
JSON_FORMAT = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def record_pages(rows: DataFrame, order: Sequence[Column], fields: Sequence[Column | str],
                 per_page: int = PER_PAGE) -> DataFrame:
    """page, n_records, body (a JSON array of ``fields``) of all rows in a total order."""
    numbered = ordinal(rows, order, "_pos").select("_pos", F.struct(*fields).alias("_r"))
    pages = (numbered.withColumn("page", (F.floor((F.col("_pos") - 1) / per_page) + 1).cast("int"))
             .groupBy("page").agg(F.sort_array(F.collect_list(F.struct("_pos", "_r"))).alias("_recs")))
    full = pages.select("page", F.size("_recs").cast("int").alias("n_records"),
                        F.to_json(F.transform("_recs", lambda r: r["_r"]), JSON_FORMAT).alias("body"))
    total = numbered.count()
    if total % per_page == 0:
        spark = rows.sparkSession
        tail = spark.createDataFrame([(total // per_page + 1, 0, "[]")],
                                     "page int, n_records int, body string")
        full = full.unionByName(tail)
    return full


def json_pages(games: DataFrame, per_page: int = PER_PAGE) -> DataFrame:
    """page, n_records, body (a JSON array of game objects in id order)."""
    return record_pages(games.select(*GAME_FIELDS), [F.col("id").asc()], GAME_FIELDS, per_page)


def land_changes(feed: DataFrame, endpoint: str, landing: str, fetch_id: int,
                 since: int | None, per_page: int = PER_PAGE) -> None:
    """Lands the rows of a change feed as an API serving them by time would send them.

    These are the rows fetched at or after ``since`` (microseconds since 1970 UTC; all
    for None), in feed order; repeated deliveries count once. Each record's
    ``timestamp`` is the time it was fetched at.
    """
    rows = feed if since is None else feed.where(
        F.col("fetched_at") >= F.timestamp_micros(F.lit(since)))
    names = SCHEMAS[endpoint].fieldNames()
    pages = record_pages(distinct_positions(rows), [F.col("fetched_at").asc(), F.col("seq").asc()],
                         [*names, F.col("fetched_at").alias("timestamp")], per_page)
    landed = {"fetch_id": F.lit(fetch_id), "endpoint": F.lit(endpoint), "fetched_at": F.current_timestamp()}
    landed = pages.withColumns(landed).select(*[F.col(f.name).cast(f.dataType) for f in FEED_PAGES])
    landed.write.mode("append").parquet(landing)


def write_pages(pages: DataFrame, path: str) -> None:
    """One text file per page, under ``path/page=<n>/``; ``_SUCCESS`` comes last.

    Tasks write the files in place, to any storage that Arrow opens. Moving each of many
    small files there afterwards would take far longer than writing it. A repeated task
    writes the same files again.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(path)
        for batch in batches:
            for page, body in zip(batch.column("page").to_pylist(), batch.column("body").to_pylist()):
                system.create_dir(f"{root}/page={page}", recursive=True)
                with system.open_output_stream(f"{root}/page={page}/part-00000.txt", compression=None) as file:
                    file.write(f"{body}\n".encode())
            yield batch.select(["page"])

    pages.select("page", "body").mapInArrow(write, "page int").write.format("noop").mode("overwrite").save()
    system, root = fs.FileSystem.from_uri(path)
    system.create_dir(root, recursive=True)
    system.open_output_stream(f"{root}/_SUCCESS").close()
