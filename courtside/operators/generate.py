"""Demo schedules drawn among stored teams, reproducible from a seed.

Every draw is a 64-bit hash of (seed, game index, draw number), so the rows
depend only on the seed and the teams, never on partitioning. Hash values are
reduced with ``pmod``; with a 64-bit hash and ranges far below 2^32 the bias
is negligible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.ordinal import ordinal

START_DATE = dt.date(2024, 10, 15)
SCORE_LOW, SCORE_HIGH = 85, 130


def _draw(seed: int, i: Column, k: int, size: Column | int) -> Column:
    """A uniform integer in 0..size-1 for draw ``k`` of game ``i``."""
    return F.pmod(F.xxhash64(F.lit(seed), i, F.lit(k)), size if isinstance(size, Column)
                  else F.lit(size))


def schedule_date(start: dt.date, i: Column) -> Column:
    """The start date plus two days per game index."""
    return F.date_add(F.lit(start), (2 * i).cast("int"))


def generate_games(teams: DataFrame, seed: int, n: int = 30,
                   start: dt.date = START_DATE) -> DataFrame:
    """n games, one every two days from ``start``, between two different
    random teams, with scores uniform in 85..130."""
    spark = teams.sparkSession
    index = ordinal(teams.select(F.col("id").alias("team_id")).distinct(),
                    [F.col("team_id").asc()], "_n") \
        .select("team_id", (F.col("_n") - 1).alias("idx"))
    t = index.count()
    if t < 2:
        return spark.createDataFrame([], "id bigint, game_date date, home_team_id bigint, "
                                         "away_team_id bigint, home_team_score int, "
                                         "away_team_score int")
    i = F.col("i")
    span = SCORE_HIGH - SCORE_LOW + 1
    draws = spark.range(n).withColumnRenamed("id", "i").select(
        "i",
        _draw(seed, i, 0, t).alias("hi"),
        _draw(seed, i, 1, t - 1).alias("_step"),
        (F.lit(SCORE_LOW) + _draw(seed, i, 2, span)).cast("int").alias("home_team_score"),
        (F.lit(SCORE_LOW) + _draw(seed, i, 3, span)).cast("int").alias("away_team_score"))
    draws = draws.withColumn("ai", F.pmod(F.col("hi") + 1 + F.col("_step"), F.lit(t)))
    home = index.select(F.col("idx").alias("hi"), F.col("team_id").alias("home_team_id"))
    away = index.select(F.col("idx").alias("ai"), F.col("team_id").alias("away_team_id"))
    return (draws.join(home, "hi").join(away, "ai")
            .select((i + 1).alias("id"), schedule_date(START_DATE if start is None else start, i)
                    .alias("game_date"), "home_team_id", "away_team_id",
                    "home_team_score", "away_team_score"))
