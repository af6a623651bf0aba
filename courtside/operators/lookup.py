"""Single-record reads answered for whole tables of requests at once.

A read by team id is a left join of the requests onto teams. A read by date
key parses the key into a date, so the join is on the stored ``game_date``;
the first game of each date (smallest id) is picked by a partial aggregate,
never by a window over a date that might hold a third of all games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.scoring import date_from_key, game_date_key
from courtside.operators.ordinal import ordinal

GAME_VALUE_COLUMNS = ["id", "game_date", "home_team_id", "away_team_id",
                      "home_team_score", "away_team_score"]


def team_by_id(requests: DataFrame, teams: DataFrame) -> DataFrame:
    """Per request: found, and the team's columns when ``key`` names a team."""
    found = teams.select(F.col("id").alias("key"), "id", "name", "city", "primary_color",
                         F.lit(True).alias("found"))
    return (requests.select("request_id", "key")
            .join(found, "key", "left")
            .select("request_id", "key", F.coalesce("found", F.lit(False)).alias("found"),
                    "id", "name", "city", "primary_color"))


def first_game_per_date(games: DataFrame) -> DataFrame:
    """Per game_date, the game with the smallest id."""
    first = games.groupBy("game_date").agg(
        F.min_by(F.struct(*GAME_VALUE_COLUMNS), "id").alias("g"))
    return first.select(*[F.col(f"g.{c}").alias(c) for c in GAME_VALUE_COLUMNS])


def game_by_date_key(requests: DataFrame, games: DataFrame) -> DataFrame:
    """Per request: the first game on the date its YYYYMMDD key names."""
    firsts = first_game_per_date(games).withColumn("_date", F.col("game_date"))
    return (requests.select("request_id", "key", date_from_key(F.col("key")).alias("_date"))
            .join(firsts, "_date", "left")
            .select("request_id", "key", F.col("id").isNotNull().alias("found"),
                    *GAME_VALUE_COLUMNS))


def with_date_key(games: DataFrame) -> DataFrame:
    return games.select("id", "game_date", game_date_key(F.col("game_date")).alias("date_key"))


def unreachable_games(games: DataFrame) -> DataFrame:
    """Games hidden from the date-key read by a smaller id on the same date."""
    per_date = games.groupBy("game_date").agg(
        F.min("id").alias("shown_id"), F.count(F.lit(1)).alias("games_on_date"))
    return (games.select("id", "game_date")
            .join(per_date.where(F.col("games_on_date") > 1), "game_date")
            .where(F.col("id") != F.col("shown_id"))
            .select("id", "game_date", "shown_id", "games_on_date"))


def paginate(games: DataFrame, per_page: int = 100) -> DataFrame:
    """Pages of ``per_page`` games in ascending id order: id, page, slot."""
    numbered = ordinal(games.select("id"), [F.col("id").asc()], "_position")
    zero_based = F.col("_position") - 1
    return numbered.select(
        "id",
        (F.floor(zero_based / per_page) + 1).cast("long").alias("page"),
        (zero_based % per_page + 1).cast("int").alias("slot"))


def encode_json_records(teams: DataFrame) -> DataFrame:
    """Each team as one JSON object with exactly its four declared fields."""
    record = F.to_json(F.struct("id", "name", "city", "primary_color"),
                       {"ignoreNullFields": "false"})
    return teams.select("id", record.alias("record"))
