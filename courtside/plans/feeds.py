"""Change-feed jobs: deliveries, late records, cursor reads and feed upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import feeds
from courtside.operators import ranking as rk
from courtside.operators.upsert import latest_by_key, upsert
from courtside.plans.standings import power_ranking_sql
from courtside.schemas import GAMES, TEAMS
from courtside.sources.tables import read_table


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records delivered more than once, with their copy counts."""
    return feeds.repeated_deliveries(read_table(spark, data_dir, "game_feed"), "game_feed") \
        .unionByName(feeds.repeated_deliveries(read_table(spark, data_dir, "team_feed"),
                                               "team_feed"))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game feed records older than a change delivered before them."""
    return feeds.late_records(read_table(spark, data_dir, "game_feed"))


def rows_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game feed rows at or after the stored games cursor, or without a time."""
    since = feeds.cursor_value(read_table(spark, data_dir, "cursors"), "games")
    return feeds.rows_since(read_table(spark, data_dir, "game_feed"), since)


def upserted_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = latest_by_key(read_table(spark, data_dir, "team_feed"), "id",
                           TEAMS.fieldNames(), "seq")
    return upsert(read_table(spark, data_dir, "teams"), latest, "id")


def upserted_games(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = latest_by_key(read_table(spark, data_dir, "game_feed"), "id",
                           GAMES.fieldNames(), "seq")
    return upsert(read_table(spark, data_dir, "games"), latest, "id")


def upsert_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored teams after merging the team feed: latest seq per id wins."""
    return upserted_teams(spark, data_dir)


def upsert_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored games after merging the game feed: latest seq per id wins."""
    return upserted_games(spark, data_dir)


def ranking_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The power ranking after applying both change feeds."""
    return rk.power_ranking(upserted_teams(spark, data_dir), upserted_games(spark, data_dir))


REPEATED_DELIVERIES_SQL = """
SELECT 'game_feed' AS feed, seq, count(*) AS copies, max(id) AS id
FROM game_feed GROUP BY seq HAVING count(*) > 1
UNION ALL
SELECT 'team_feed', seq, count(*), max(id) FROM team_feed GROUP BY seq HAVING count(*) > 1"""

LATE_RECORDS_SQL = """
WITH rows AS (SELECT DISTINCT seq, id, timestamp FROM game_feed),
marked AS (
    SELECT *, max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS newest_before
    FROM rows)
SELECT seq, id, timestamp, newest_before,
       CAST(epoch_us(newest_before) - epoch_us(timestamp) AS DOUBLE) / 1e6 AS lag_seconds
FROM marked WHERE timestamp < newest_before"""

ROWS_SINCE_SQL = """
SELECT f.* FROM game_feed f
WHERE f.timestamp IS NULL
   OR f.timestamp >= coalesce((SELECT max(last_timestamp) FROM cursors WHERE endpoint = 'games'),
                              f.timestamp)"""

_LATEST_TEAMS = """
latest AS (
    SELECT id, name, city, primary_color FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS k
        FROM team_feed WHERE id IS NOT NULL) WHERE k = 1
),
merged_teams AS (
    SELECT * FROM teams WHERE id NOT IN (SELECT id FROM latest)
    UNION ALL SELECT * FROM latest
)"""

_LATEST_GAMES = """
latest_games AS (
    SELECT id, game_date, home_team_id, away_team_id, home_team_score, away_team_score FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS k
        FROM game_feed WHERE id IS NOT NULL) WHERE k = 1
),
merged_games AS (
    SELECT * FROM games WHERE id NOT IN (SELECT id FROM latest_games)
    UNION ALL SELECT * FROM latest_games
)"""

UPSERT_TEAMS_SQL = f"WITH {_LATEST_TEAMS} SELECT * FROM merged_teams"
UPSERT_GAMES_SQL = f"WITH {_LATEST_GAMES} SELECT * FROM merged_games"

RANKING_FROM_FEEDS_SQL = power_ranking_sql(
    "merged_teams", "merged_games", prefix=f"{_LATEST_TEAMS}, {_LATEST_GAMES},")

# Streamed feeds end in the same tables as their batch upserts.
STREAM_TEAM_FEED_SQL = UPSERT_TEAMS_SQL

STREAM_GAME_FEED_SQL = """
WITH usable AS (
    SELECT * FROM game_feed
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

STREAM_RANKING_REFRESH_SQL = power_ranking_sql("teams", "merged_games", prefix=f"{_LATEST_GAMES},")
