"""Ingest jobs: landed pages and change feeds into the stored tables.

Loading jobs write into a :class:`TableStore`: each table write is a new
committed version, so a reader never sees half a load, and a step starts only
after the write before it has committed. Cursors move only after the table
they describe is written. Re-running a load over the same inputs gives the
same tables, because upserts are by key and the latest record wins.

Jobs that take ``tables_dir`` keep their tables and cursors there, so the next
run goes on from them; without it, every run starts from ``data_dir``.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import feeds
from courtside.operators.loading import (
    check_game_records, check_team_records, upsert_checked, upsert_matched,
)
from courtside.operators.quality import constraint_violations, orphans, team_references
from courtside.operators.ranking import power_ranking
from courtside.operators.records import GAME_MATCH, project_game_columns
from courtside.operators.upsert import latest_by_key, upsert
from courtside.plans.feeds import STREAM_GAME_FEED_SQL
from courtside.plans.quality import ensure_tables, stored_tables
from courtside.plans.standings import POWER_RANKING_SQL, report
from courtside.schemas import GAMES, GAMES_SPEC, TEAMS, TEAMS_SPEC
from courtside.sources import pages as pg
from courtside.sources.paged_api import land_fetch, landed_pages
from courtside.sources.store import TableStore, path_exists
from courtside.sources.tables import read_table
from courtside.streaming.feeds import known_teams_only

log = logging.getLogger("courtside.ingest")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_pages")


def decode_json_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed page: a JSON array with its element count, or a bad page."""
    return pg.decode_json_pages(_pages(spark, data_dir))


def concat_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch: where its pages end, what is dropped, how many records it brings."""
    return pg.concat_pages(_pages(spark, data_dir))


def read_paged_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record delivered by the landed pages, in order."""
    return pg.read_paged_json(_pages(spark, data_dir))


def ingest_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records fetched and fetches landed, per endpoint."""
    return pg.ingest_row_count(_pages(spark, data_dir))


def next_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each endpoint's next cursor: the newest record time, never moving back."""
    pages = _pages(spark, data_dir)
    records = pg.read_paged_json(pages, with_variant=True)
    return pg.next_cursor(records, read_table(spark, data_dir, "cursors"),
                          endpoints=pages.select("endpoint"))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched game records mapped onto the games columns by name."""
    pages = _pages(spark, data_dir).where(F.col("endpoint") == "games")
    return project_game_columns(pg.read_paged_json(pages, with_variant=True))


def _quarantine(checked: DataFrame, pages: DataFrame, flags: DataFrame) -> DataFrame:
    """Rejected records and pages that load nothing, each with its reasons."""
    records = checked.where(~F.col("valid")).select(
        "fetch_id", "page", "position", "record", "reasons")
    bad_pages = pg.quarantined_pages(pages, flags=flags).select(
        "fetch_id", "page", F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("record"), F.array("reason").alias("reasons"))
    return records.unionByName(bad_pages)


def load_endpoint(store: TableStore, pages: DataFrame, endpoint: str,
                  check: Callable[[DataFrame], DataFrame],
                  merge: Callable[[DataFrame, DataFrame], DataFrame],
                  checks: Callable[[DataFrame], DataFrame],
                  also: Callable[[DataFrame], object] = lambda checked: None,
                  flags: DataFrame | None = None) -> DataFrame:
    """Shared load steps for one endpoint.

    ``check`` turns records into checked ones, ``merge`` applies these to the stored
    table, and ``checks`` finds what breaks the table's rules afterwards. ``also``
    writes what else the load should leave behind; the cursor moves last.

    Page flags (one row per page, no bodies; ``flags`` where the caller has them) and
    the checked records are each computed once and checkpointed; the table write, the
    quarantine, the cursor and the log all read those results.
    """
    ensure_tables(store, (endpoint, "cursors"))
    mine = pages.where(F.col("endpoint") == endpoint)
    flags = pg.page_flags(mine).checkpoint(eager=True) if flags is None else flags
    records = pg.read_paged_json(mine, with_variant=True, flags=flags)
    checked = check(records).checkpoint(eager=True)
    store.write(endpoint, merge(checked, store.read(endpoint)))
    table = store.read(endpoint)
    store.write(f"{endpoint}_quarantine", _quarantine(checked, mine, flags))
    store.write(f"{endpoint}_checks", checks(table))
    also(checked)
    summary = checked.agg(F.count(F.lit(1)).alias("n"),
                          F.count_distinct("fetch_id").alias("f")).first()
    store.write("cursors", feeds.advance_cursor(store.read("cursors"), endpoint,
                                                checked.select("record_time")))
    log.info("fetched %d %s records from %d fetches", summary["n"], endpoint, summary["f"])
    return table


def team_checks(table: DataFrame) -> DataFrame:
    """Stored teams that break the table's constraints."""
    return constraint_violations(table, TEAMS_SPEC).withColumn(
        "team_id", F.lit(None).cast("long"))


def game_checks(teams: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Finds stored games that break the table's constraints or name a team not in ``teams``."""

    def checks(table: DataFrame) -> DataFrame:
        found = orphans(team_references(table), teams, "games").withColumn(
            "rule", F.lit("orphan"))
        return constraint_violations(table, GAMES_SPEC).withColumn(
            "team_id", F.lit(None).cast("long")).unionByName(found)

    return checks


def merge_by_id(columns: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Applies the latest accepted record per id to a stored table."""
    return lambda checked, stored: upsert_checked(checked, stored, columns)


def load_team_pages(store: TableStore, pages: DataFrame) -> DataFrame:
    """Load the team records of ``pages`` into the store's teams table."""
    return load_endpoint(store, pages, "teams", check_team_records,
                         merge_by_id(TEAMS.fieldNames()), team_checks)


def load_game_pages(store: TableStore, pages: DataFrame) -> DataFrame:
    """Load the game records of ``pages`` into the store's games table."""
    teams = store.read("teams")
    return load_endpoint(store, pages, "games", lambda r: check_game_records(r, teams),
                         merge_by_id(GAMES.fieldNames()), game_checks(teams))


def load_game_pages_without_id(store: TableStore, pages: DataFrame) -> DataFrame:
    """Load game records that carry no id, or one to ignore, into the store's games.

    Date, home team and away team tell games apart. A game that is not stored yet gets
    a new id. Loading the same pages again changes nothing.
    """
    teams = store.read("teams")
    return load_endpoint(store, pages, "games",
                         lambda r: check_game_records(r, teams, GAME_MATCH),
                         upsert_matched, game_checks(teams))


def refresh_ranking(store: TableStore) -> DataFrame:
    """Recompute the ranking from the stored tables and store it by rank.

    Missing tables are created empty with their declared schemas first.
    """
    ensure_tables(store, ("teams", "games", "ranking_snapshot"))
    fresh = power_ranking(store.read("teams"), store.read("games"))
    stored = store.read("ranking_snapshot")
    store.write("ranking_snapshot", upsert(stored, fresh.select(*stored.columns), "rank"))
    ranking = store.read("ranking_snapshot")
    store.write("ranking_report", report(ranking))
    return ranking


def ingest_team_pages(spark: SparkSession, data_dir: str, tables_dir: str | None = None
                      ) -> DataFrame:
    """Load landed team pages into the stored teams."""
    store = stored_tables(spark, data_dir, "ingest-team-pages", tables_dir)
    return load_team_pages(store, _pages(spark, data_dir))


def ingest_game_pages(spark: SparkSession, data_dir: str, tables_dir: str | None = None
                      ) -> DataFrame:
    """Load landed game pages into the stored games."""
    store = stored_tables(spark, data_dir, "ingest-game-pages", tables_dir)
    return load_game_pages(store, _pages(spark, data_dir))


def ingest_games_without_id(spark: SparkSession, data_dir: str, tables_dir: str | None = None
                            ) -> DataFrame:
    """Load landed game pages by date and teams; ``id`` is NULL for games added now."""
    store = stored_tables(spark, data_dir, "ingest-games-without-id", tables_dir)
    ensure_tables(store, ("games",))
    known = store.read("games").agg(F.max("id")).first()[0]
    games = load_game_pages_without_id(store, _pages(spark, data_dir))
    return games.withColumn("id", F.when(F.col("id") <= F.lit(known).cast("long"), F.col("id")))


def ranking_refresh(spark: SparkSession, data_dir: str, tables_dir: str | None = None
                    ) -> DataFrame:
    """Recompute the power ranking and store it over the previous one, by rank."""
    return refresh_ranking(stored_tables(spark, data_dir, "ranking-refresh", tables_dir))


def daily_refresh(spark: SparkSession, data_dir: str, tables_dir: str | None = None
                  ) -> DataFrame:
    """Team pages, then game pages, then the ranking, each after the last wrote."""
    store = stored_tables(spark, data_dir, "daily-refresh", tables_dir)
    pages = _pages(spark, data_dir)
    load_team_pages(store, pages)
    load_game_pages(store, pages)
    return refresh_ranking(store)


def fetch_and_load(store: TableStore, endpoint: str, fetcher: str,
                   options: dict[str, str] | None = None, per_page: int = pg.PER_PAGE) -> DataFrame:
    """Fetch what changed since the endpoint's stored cursor and load it.

    Pages land in the store's ``landed_pages`` folder under a new fetch number. The
    cursor moves once their records are loaded, so a run that breaks off is made
    good by the next one. A fetch with a page that is not a JSON array raises and
    loads nothing.
    """
    spark, landing = store.spark, f"{store.root}/landed_pages"
    ensure_tables(store, ("teams", "games", "cursors"))
    cursor = feeds.cursor_value(store.read("cursors"), endpoint)
    since = None if cursor is None else (EPOCH + dt.timedelta(microseconds=cursor)).isoformat()
    fetch_id = 1
    if path_exists(spark, landing):
        fetch_id += landed_pages(spark, landing).agg(F.max("fetch_id")).first()[0] or 0
    land_fetch(spark, endpoint, landing, fetch_id, fetcher, options, per_page, since=since)
    pages = landed_pages(spark, landing).where(F.col("fetch_id") == fetch_id)
    if pg.concat_pages(pages, per_page).where("failed").count():
        raise RuntimeError(f"fetch {fetch_id} of {endpoint} holds a page that is not a JSON array")
    load = load_team_pages if endpoint == "teams" else load_game_pages
    return load(store, pages)


def apply_game_feed(store: TableStore, feed: DataFrame, version: int | None = None) -> DataFrame:
    """Upsert feed rows into the store's games; rows with a NULL id or an
    unknown non-null team id are quarantined. Returns the quarantined rows."""
    teams = store.read("teams").select("id").distinct()

    def known(col: str) -> DataFrame:
        return teams.select(F.col("id").alias(col), F.lit(True).alias(f"_{col}_ok"))

    checked = (feed.join(known("home_team_id"), "home_team_id", "left")
               .join(known("away_team_id"), "away_team_id", "left"))
    bad = (F.col("id").isNull()
           | (F.col("home_team_id").isNotNull() & F.col("_home_team_id_ok").isNull())
           | (F.col("away_team_id").isNotNull() & F.col("_away_team_id_ok").isNull()))
    checked = checked.withColumn("_bad", bad).drop("_home_team_id_ok", "_away_team_id_ok")
    latest = latest_by_key(checked.where(~F.col("_bad")), "id", GAMES.fieldNames(), "seq")
    store.write("games", upsert(store.read("games"), latest, "id"), version)
    return checked.where("_bad").drop("_bad")


def incremental_ingest(spark: SparkSession, data_dir: str, tables_dir: str | None = None
                       ) -> DataFrame:
    """Apply game feed rows at or after the games cursor, then move the cursor."""
    store = stored_tables(spark, data_dir, "incremental-ingest", tables_dir)
    since = feeds.cursor_value(store.read("cursors"), "games")
    taken = feeds.rows_since(read_table(spark, data_dir, "game_feed"), since)
    quarantined = apply_game_feed(store, taken)
    store.write("game_feed_quarantine", quarantined)
    store.write("cursors", feeds.advance_cursor(store.read("cursors"), "games",
                                                taken.select("timestamp")))
    return store.read("games")


def missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games that ``incremental_ingest`` leaves wrong or missing, since their last change is
    dated before the cursor, with the feed row that mends each."""
    since = feeds.cursor_value(read_table(spark, data_dir, "cursors"), "games")
    named = read_table(spark, data_dir, "game_feed").where(F.col("id").isNotNull())
    usable = known_teams_only(read_table(spark, data_dir, "teams"))(named)
    return feeds.missed_changes(read_table(spark, data_dir, "games"), usable, since)


RANKING_REFRESH_SQL = f"""
WITH fresh AS ({POWER_RANKING_SQL})
SELECT * FROM fresh
UNION ALL
SELECT * FROM ranking_snapshot WHERE rank NOT IN (SELECT rank FROM fresh)"""

INCREMENTAL_INGEST_SQL = """
WITH taken AS (
    SELECT * FROM game_feed
    WHERE timestamp IS NULL
       OR timestamp >= coalesce((SELECT max(last_timestamp) FROM cursors
                                 WHERE endpoint = 'games'), timestamp)
),
usable AS (
    SELECT * FROM taken
    WHERE id IS NOT NULL
      AND (home_team_id IS NULL OR home_team_id IN (SELECT id FROM teams))
      AND (away_team_id IS NULL OR away_team_id IN (SELECT id FROM teams))
),
latest AS (
    SELECT id, game_date, home_team_id, away_team_id, home_team_score, away_team_score
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS k FROM usable)
    WHERE k = 1
)
SELECT * FROM games WHERE id NOT IN (SELECT id FROM latest)
UNION ALL SELECT * FROM latest"""

# Both loads in full, compared game by game.
MISSED_CHANGES_SQL = f"""
WITH loaded AS ({INCREMENTAL_INGEST_SQL}),
expected AS ({STREAM_GAME_FEED_SQL}),
applied AS (
    SELECT id, seq, timestamp FROM game_feed
    WHERE (home_team_id IS NULL OR home_team_id IN (SELECT id FROM teams))
      AND (away_team_id IS NULL OR away_team_id IN (SELECT id FROM teams))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
),
compared AS (
    SELECT e.id, l.id IS NULL AS missing, list_filter([
        CASE WHEN l.id IS NULL OR e.away_team_id IS DISTINCT FROM l.away_team_id THEN 'away_team_id' END,
        CASE WHEN l.id IS NULL OR e.away_team_score IS DISTINCT FROM l.away_team_score THEN 'away_team_score' END,
        CASE WHEN l.id IS NULL OR e.game_date IS DISTINCT FROM l.game_date THEN 'game_date' END,
        CASE WHEN l.id IS NULL OR e.home_team_id IS DISTINCT FROM l.home_team_id THEN 'home_team_id' END,
        CASE WHEN l.id IS NULL OR e.home_team_score IS DISTINCT FROM l.home_team_score THEN 'home_team_score' END
    ], lambda f: f IS NOT NULL) AS fields
    FROM expected e LEFT JOIN loaded l ON l.id = e.id
)
SELECT c.id, a.seq, a.timestamp, c.missing, c.fields
FROM compared c JOIN applied a ON a.id = c.id WHERE len(c.fields) > 0"""

_PAGE_COUNTS_SQL = """
pages AS (SELECT DISTINCT fetch_id, endpoint, page, body FROM feed_pages),
counted AS (
    SELECT fetch_id, endpoint, page,
           CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
                THEN CAST(json_array_length(body) AS INTEGER) END AS n
    FROM pages
),
ends AS (
    SELECT fetch_id, min(page) FILTER (WHERE n < 100) AS end_page FROM counted GROUP BY fetch_id
),
flagged AS (
    SELECT c.*, e.end_page, (e.end_page IS NULL OR c.page <= e.end_page) AS kept
    FROM counted c JOIN ends e USING (fetch_id)
),
fetches AS (
    SELECT fetch_id, max(endpoint) AS endpoint, CAST(count(*) AS INTEGER) AS pages_landed,
           max(end_page) AS end_page,
           CAST(count(*) FILTER (WHERE NOT kept) AS INTEGER) AS pages_dropped,
           bool_or(kept AND n IS NULL) AS failed,
           CASE WHEN NOT bool_or(kept AND n IS NULL)
                THEN CAST(sum(n) FILTER (WHERE kept) AS BIGINT) END AS records
    FROM flagged GROUP BY fetch_id
)"""

DECODE_JSON_PAGES_SQL = f"""WITH {_PAGE_COUNTS_SQL}
SELECT fetch_id, page, endpoint, n IS NOT NULL AS ok, n AS n_records FROM counted"""

CONCAT_PAGES_SQL = f"""WITH {_PAGE_COUNTS_SQL}
SELECT fetch_id, endpoint, pages_landed, end_page, pages_dropped, failed, records FROM fetches"""

INGEST_ROW_COUNT_SQL = f"""WITH {_PAGE_COUNTS_SQL}
SELECT endpoint, count(*) AS fetches, CAST(coalesce(sum(records), 0) AS BIGINT) AS records
FROM fetches GROUP BY endpoint"""
