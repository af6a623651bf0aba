"""Read a paged JSON API into landed page rows, page ranges in parallel.

A fetch asks an endpoint for pages 1, 2, ... of ``per_page`` records and
ends at the first short page; the page count is not known in advance. Pages
are therefore read in bounded waves: each wave is one Spark read of a range
of pages, split into partitions of consecutive pages that executors fetch in
parallel (a partition stops early at a short page). Each wave is appended to
the landing folder as ``feed_pages`` rows, and the next wave starts only when
no landed page so far ends the fetch. Pages fetched past the end are cut by
the page reader, exactly as for pages landed twice or out of order.

How a page is fetched is a function ``fetch(options, endpoint, page,
per_page, since) -> str`` named by ``module:function``; it runs on the
executors. Two are provided: HTTP GET with retries, and reading captured
responses from files.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import os
import time
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from courtside.schemas import FEED_PAGES

FORMAT = "paged_api"


class PageRange(InputPartition):
    """Consecutive pages fetched by one task."""

    def __init__(self, first: int, last: int):
        super().__init__((first, last))
        self.first, self.last = first, last


def _resolve(path: str):
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


def _is_short(body: str, per_page: int) -> bool:
    try:
        value = json.loads(body)
    except ValueError:
        return False
    return isinstance(value, list) and len(value) < per_page


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options = dict(options)
        self.endpoint = options["endpoint"]
        self.fetch_id = int(options.get("fetch_id", "1"))
        self.first = int(options.get("first_page", "1"))
        self.last = int(options["last_page"])
        self.per_page = int(options.get("per_page", "100"))
        self.span = int(options.get("pages_per_partition", "1"))
        self.since = options.get("since")
        self.fetcher = options.get("fetcher", "courtside.sources.paged_api:fetch_http")

    def partitions(self) -> list[PageRange]:
        return [PageRange(p, min(p + self.span - 1, self.last))
                for p in range(self.first, self.last + 1, self.span)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        fetch = _resolve(self.fetcher)
        for page in range(partition.first, partition.last + 1):
            body = fetch(self.options, self.endpoint, page, self.per_page, self.since)
            yield (self.fetch_id, self.endpoint, page, dt.datetime.now(dt.timezone.utc), body)
            if _is_short(body, self.per_page):
                break


class PagedApiDataSource(DataSource):
    """``spark.read.format("paged_api")``: pages ``first_page..last_page`` of
    one endpoint, as (fetch_id, endpoint, page, fetched_at, body) rows."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        return FEED_PAGES

    def reader(self, schema) -> PagedApiReader:
        return PagedApiReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(PagedApiDataSource)


def land_fetch(spark: SparkSession, endpoint: str, landing: str, fetch_id: int,
               fetcher: str, options: dict[str, str] | None = None, per_page: int = 100,
               wave_pages: int = 64, pages_per_partition: int = 4,
               since: str | None = None, max_pages: int | None = None) -> int:
    """Fetch one endpoint in waves into ``landing``; return the pages landed.

    Stops after the wave that lands the fetch's end page or a page that is
    not a JSON array (the fetch has then failed). ``max_pages``, when given,
    bounds a runaway source: a fetch that has not ended by then raises.
    """
    register(spark)
    first, landed = 1, 0
    while max_pages is None or first <= max_pages:
        last = first + wave_pages - 1 if max_pages is None else min(first + wave_pages - 1,
                                                                    max_pages)
        reader = (spark.read.format(FORMAT)
                  .option("endpoint", endpoint).option("fetch_id", str(fetch_id))
                  .option("first_page", str(first)).option("last_page", str(last))
                  .option("per_page", str(per_page)).option("fetcher", fetcher)
                  .option("pages_per_partition", str(pages_per_partition)))
        if since is not None:
            reader = reader.option("since", since)
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        reader.load().write.mode("append").parquet(landing)
        wave = (spark.read.schema(FEED_PAGES).parquet(landing)
                .where((F.col("fetch_id") == fetch_id) & F.col("page").between(first, last)))
        n = F.json_array_length("body")
        summary = wave.agg(F.count(F.lit(1)).alias("pages"),
                           F.count_if(n.isNull() | (n < per_page)).alias("ends")).first()
        landed += summary["pages"]
        if summary["ends"] > 0 or summary["pages"] == 0:
            return landed
        first = last + 1
    raise RuntimeError(f"the fetch of {endpoint} had not ended after {max_pages} pages")


def landed_pages(spark: SparkSession, landing: str) -> DataFrame:
    return spark.read.schema(FEED_PAGES).parquet(landing)


def fetch_http(options: dict[str, str], endpoint: str, page: int, per_page: int,
               since: str | None) -> str:
    """GET ``<base_url>/<endpoint>?page=&per_page=[&since=]`` with retries.

    Options: ``base_url``, optional ``token`` (sent as a bearer token),
    ``timeout`` seconds (10), ``attempts`` (5); waits grow exponentially
    between 4 and 60 seconds.
    """
    params = {"page": page, "per_page": per_page}
    if since:
        params["since"] = since
    url = f"{options['base_url'].rstrip('/')}/{endpoint}?{urllib.parse.urlencode(params)}"
    request = urllib.request.Request(url)
    if options.get("token"):
        request.add_header("Authorization", f"Bearer {options['token']}")
    attempts = int(options.get("attempts", "5"))
    for attempt in range(attempts):
        try:
            with urllib.request.urlopen(request, timeout=float(options.get("timeout", "10"))) \
                    as response:
                return response.read().decode("utf-8")
        except OSError:
            if attempt == attempts - 1:
                raise
            time.sleep(min(60.0, max(4.0, 2.0 ** attempt)))
    raise RuntimeError("unreachable")


def fetch_from_files(options: dict[str, str], endpoint: str, page: int, per_page: int,
                     since: str | None) -> str:
    """Captured responses: ``<root>/<endpoint>/<page>.json``.

    The page after the last one is ``[]``. A page missing before that raises, and
    so does a missing folder, as on a machine that does not share it.
    """
    folder = os.path.join(options["root"], endpoint)
    path = os.path.join(folder, f"{page}.json")
    if not os.path.exists(path):
        held = [int(name[:-5]) for name in os.listdir(folder) if name[:-5].isdigit()]
        if max(held, default=0) > page:
            raise FileNotFoundError(path)
        return "[]"
    with open(path, encoding="utf-8") as handle:
        return handle.read()
