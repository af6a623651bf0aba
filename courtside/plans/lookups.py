"""Read jobs: single-record lookups, date keys, paging and JSON export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import lookup
from courtside.sources.tables import read_table


def _requests(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_requests").where(F.col("endpoint") == endpoint)


def team_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every team read: the stored team, or not found."""
    return lookup.team_by_id(_requests(spark, data_dir, "teams"),
                             read_table(spark, data_dir, "teams"))


def game_by_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every game read by YYYYMMDD key: the first game that day, or not found."""
    return lookup.game_by_date_key(_requests(spark, data_dir, "games"),
                                   read_table(spark, data_dir, "games"))


def game_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored game with its eight-digit date key."""
    return lookup.with_date_key(read_table(spark, data_dir, "games"))


def unreachable_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games the date-key read never returns."""
    return lookup.unreachable_games(read_table(spark, data_dir, "games"))


def paginate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored games numbered into pages of 100 in id order."""
    return lookup.paginate(read_table(spark, data_dir, "games"))


def encode_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored team as one JSON record."""
    return lookup.encode_json_records(read_table(spark, data_dir, "teams"))


TEAM_BY_ID_SQL = """
SELECT r.request_id, r.key, t.id IS NOT NULL AS found, t.id, t.name, t.city, t.primary_color
FROM lookup_requests r LEFT JOIN teams t ON t.id = r.key
WHERE r.endpoint = 'teams'"""

GAME_BY_DATE_KEY_SQL = """
WITH firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_date ORDER BY id) AS k
                   FROM games) WHERE k = 1
)
SELECT r.request_id, r.key, f.id IS NOT NULL AS found, f.id, f.game_date, f.home_team_id,
       f.away_team_id, f.home_team_score, f.away_team_score
FROM lookup_requests r
LEFT JOIN firsts f ON strftime(f.game_date, '%Y%m%d') = CAST(r.key AS VARCHAR)
WHERE r.endpoint = 'games'"""

GAME_DATE_KEY_SQL = "SELECT id, game_date, strftime(game_date, '%Y%m%d') AS date_key FROM games"

UNREACHABLE_GAMES_SQL = """
SELECT id, game_date, shown_id, games_on_date FROM (
    SELECT id, game_date, min(id) OVER (PARTITION BY game_date) AS shown_id,
           count(*) OVER (PARTITION BY game_date) AS games_on_date
    FROM games) WHERE id <> shown_id"""

PAGINATE_SQL = """
SELECT id, CAST((p - 1) // 100 + 1 AS BIGINT) AS page, CAST((p - 1) % 100 + 1 AS INTEGER) AS slot
FROM (SELECT id, row_number() OVER (ORDER BY id) AS p FROM games)"""
