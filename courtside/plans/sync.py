"""Repeated syncs: fetch what changed, load it, and remember how far this went.

A run asks an API for everything that changed since the stored cursor of each
endpoint, lands all pages, and makes sure that they are whole before it loads any.
Teams load before games, so that games may name new teams. Cursors move only after
their tables are written, and the run counts as done only after that: a run that
stops on the way is made good by the next one, which asks for the same changes
again and takes the same number. Loading a change twice leaves one.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import feeds
from courtside.operators.loading import check_game_records, check_team_records
from courtside.operators.records import GAME_MIRROR, TEAM_MIRROR
from courtside.operators.upsert import upsert
from courtside.plans.ingest import game_checks, load_endpoint, merge_by_id, team_checks
from courtside.plans.quality import ensure_tables, stored_tables
from courtside.schemas import GAMES, TEAMS
from courtside.sources import pages as pg
from courtside.sources.paged_api import landed_pages
from courtside.sources.publish import land_changes
from courtside.sources.store import TableStore, path_exists
from courtside.sources.tables import read_table

log = logging.getLogger("courtside.sync")

#: Lands one fetch: (endpoint, landing folder, fetch number, since in microseconds or None).
Api = Callable[[str, str, int, int | None], object]

FIRST_RUN_UNTIL = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def fetch_changes(store: TableStore, api: Api, endpoint: str) -> tuple[int | None, DataFrame, DataFrame]:
    """The cursor sent, the pages landed for it and their flags; raises if a page is bad or missing.

    The flags are kept, so that the load and the log need not parse the pages again.
    """
    landing = f"{store.root}/landed_pages"
    since = feeds.cursor_value(store.read("cursors"), endpoint)
    fetch_id = 1
    if path_exists(store.spark, landing):
        fetch_id += landed_pages(store.spark, landing).agg(F.max("fetch_id")).first()[0] or 0
    api(endpoint, landing, fetch_id, since)
    pages = landed_pages(store.spark, landing).where(F.col("fetch_id") == fetch_id)
    flags = pg.page_flags(pages).checkpoint(eager=True)
    if flags.isEmpty() or not pg.missing_pages(pages, flags=flags).isEmpty():
        raise RuntimeError(f"fetch {fetch_id} of {endpoint} lacks a page or holds one that is not a JSON array")
    return since, pages, flags


def sync(store: TableStore, api: Api) -> DataFrame:
    """One run over the store's tables; returns its games with the last run that loaded each.

    Records without an id, and games of teams that are not stored, are set aside in
    ``teams_quarantine`` and ``games_quarantine``, one version of the table per load.
    """
    ensure_tables(store, ("teams", "games", "cursors", "game_runs", "sync_runs"))
    run = 1 + (store.read("sync_runs").agg(F.max("run")).first()[0] or 0)
    fetched = {endpoint: fetch_changes(store, api, endpoint) for endpoint in ("teams", "games")}

    def remember(checked: DataFrame) -> None:
        loaded = checked.where("valid").select("id", F.lit(run).alias("last_run")).distinct()
        store.write("game_runs", upsert(store.read("game_runs"), loaded, "id"))

    load_endpoint(store, fetched["teams"][1], "teams", partial(check_team_records, rules=TEAM_MIRROR),
                  merge_by_id(TEAMS.fieldNames()), team_checks, flags=fetched["teams"][2])
    teams = store.read("teams")
    load_endpoint(store, fetched["games"][1], "games", partial(check_game_records, teams=teams, rules=GAME_MIRROR),
                  merge_by_id(GAMES.fieldNames()), game_checks(teams), also=remember,
                  flags=fetched["games"][2])

    done = store.read("sync_runs")
    for endpoint, (since, pages, flags) in fetched.items():
        received = pg.concat_pages(pages, flags=flags).select(
            F.lit(run).alias("run"), F.lit(endpoint).alias("endpoint"),
            F.timestamp_micros(F.lit(since).cast("long")).alias("cursor_sent"), "records")
        log.info("run %d: asked for %s since %s, received %d", run, endpoint, since, received.first()["records"])
        done = done.unionByName(received)
    store.write("sync_runs", done)
    return store.read("games").join(store.read("game_runs"), "id", "left")


def scheduled_sync(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Two runs over the change feeds, as an API would serve them before a date and later."""
    store = stored_tables(spark, data_dir, "scheduled-sync", tables_dir)

    def api(endpoint: str, landing: str, fetch_id: int, since: int | None, until: dt.datetime | None = None) -> None:
        feed = read_table(spark, data_dir, {"teams": "team_feed", "games": "game_feed"}[endpoint])
        seen = feed if until is None else feed.where(F.col("fetched_at") < F.lit(until))
        land_changes(seen, endpoint, landing, fetch_id, since)

    sync(store, partial(api, until=FIRST_RUN_UNTIL))
    return sync(store, api)


#: The games after both runs. A run's records that count are its last per id.
SCHEDULED_SYNC_SQL = """
WITH team_rows AS (SELECT DISTINCT * FROM team_feed),
game_rows AS (SELECT DISTINCT * FROM game_feed),
team_cursor AS (
    SELECT (SELECT max(last_timestamp) FROM cursors WHERE endpoint = 'teams') AS c1
),
game_cursor AS (
    SELECT c1, greatest(c1, (SELECT max(fetched_at) FROM game_rows
                             WHERE fetched_at < TIMESTAMPTZ '2026-05-01 00:00:00+00'
                               AND (c1 IS NULL OR fetched_at >= c1))) AS c2
    FROM (SELECT (SELECT max(last_timestamp) FROM cursors WHERE endpoint = 'games') AS c1)
),
known AS (
    SELECT id, 1 AS run FROM teams
    UNION ALL
    SELECT id, CASE WHEN fetched_at < TIMESTAMPTZ '2026-05-01 00:00:00+00' THEN 1 ELSE 2 END
    FROM team_rows, team_cursor WHERE c1 IS NULL OR fetched_at >= c1
),
first_known AS (SELECT id, min(run) AS run FROM known WHERE id IS NOT NULL GROUP BY id),
received AS (
    SELECT 1 AS run, g.* FROM game_rows g, game_cursor
    WHERE fetched_at < TIMESTAMPTZ '2026-05-01 00:00:00+00' AND (c1 IS NULL OR fetched_at >= c1)
    UNION ALL
    SELECT 2, g.* FROM game_rows g, game_cursor WHERE c2 IS NULL OR fetched_at >= c2
),
loaded AS (
    SELECT r.* FROM received r
    LEFT JOIN first_known h ON h.id = r.home_team_id LEFT JOIN first_known a ON a.id = r.away_team_id
    WHERE r.id IS NOT NULL AND (r.home_team_id IS NULL OR h.run <= r.run)
      AND (r.away_team_id IS NULL OR a.run <= r.run)
),
latest AS (
    SELECT * FROM loaded
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run DESC, fetched_at DESC, seq DESC) = 1
)
SELECT id, game_date, home_team_id, away_team_id, home_team_score, away_team_score, NULL AS last_run
FROM games WHERE id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT id, game_date, home_team_id, away_team_id, home_team_score, away_team_score, run FROM latest"""
