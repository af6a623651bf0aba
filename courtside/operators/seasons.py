"""Head-to-head records and per-season standings.

A season runs from 1 October to 30 September and is named by the year it
starts in, so archive games fall into their own seasons instead of mixing
with current ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators import ranking as rk


def season_of(game_date: Column) -> Column:
    """The starting year of the October-to-September season holding a date."""
    return (F.year(game_date) - F.when(F.month(game_date) < 10, 1).otherwise(0)).cast("int")


def head_to_head(teams: DataFrame, games: DataFrame) -> DataFrame:
    """Per pair of different known teams that met: games, wins each way,
    draws, and the lower id's summed margin over games with both scores."""
    ids = teams.select("id")
    home, away = F.col("home_team_id"), F.col("away_team_id")
    hs, aw = F.col("home_team_score").cast("long"), F.col("away_team_score").cast("long")
    met = (games.where(home.isNotNull() & away.isNotNull() & (home != away))
           .join(ids.withColumnRenamed("id", "home_team_id"), "home_team_id", "left_semi")
           .join(ids.withColumnRenamed("id", "away_team_id"), "away_team_id", "left_semi"))
    low_is_home = home < away
    low_margin = F.when(low_is_home, hs - aw).otherwise(aw - hs)
    return (met.groupBy(F.least(home, away).alias("team_a"), F.greatest(home, away).alias("team_b"))
            .agg(F.count(F.lit(1)).alias("games"),
                 F.count_if(low_margin > 0).alias("a_wins"),
                 F.count_if(low_margin < 0).alias("b_wins"),
                 F.count_if(low_margin == 0).alias("draws"),
                 F.sum(low_margin).alias("a_margin")))


def season_standings(teams: DataFrame, games: DataFrame) -> DataFrame:
    """Per season, every team that played in it, ranked by the power ranking
    rules over that season's games."""
    sides = rk.game_sides(games.withColumn("season", season_of(F.col("game_date"))),
                          keep=("season",))
    totals = rk.side_totals(sides, by=("season", "team_id"))
    stats = (totals.join(teams.select(F.col("id").alias("team_id")), "team_id", "left_semi")
             .select("season", "team_id", F.col("wins").cast("int").alias("wins"),
                     F.col("losses").cast("int").alias("losses"),
                     F.col("score_differential").cast("int").alias("score_differential")))
    ranked = rk.rank_teams(stats, partition_by=("season",))
    return ranked.select("season", "rank", "team_id", "wins", "losses", "points",
                         "score_differential")


def team_form(teams: DataFrame, games: DataFrame, last: int = 10) -> DataFrame:
    """Each team's record over its ``last`` most recent decided games.

    Games are ordered by date, then id, newest first; a decided game has both
    scores. The row-number filter lets every task cut each team to ``last``
    games before the shuffle, so a team holding a large share of all games
    brings few rows to its window.
    """
    sides = rk.game_sides(games, keep=("id", "game_date")).where(F.col("margin").isNotNull())
    newest_first = Window.partitionBy("team_id").orderBy(F.desc("game_date"), F.desc("id"))
    numbered = sides.withColumn("_recent", F.row_number().over(newest_first))
    recent = numbered.where(F.col("_recent") <= last).groupBy("team_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if("won").alias("wins"),
        F.count_if("lost").alias("losses"),
        F.count_if(F.col("margin") == 0).alias("draws"),
        F.sum("margin").alias("score_differential"))
    return (teams.select(F.col("id").alias("team_id")).join(recent, "team_id", "left")
            .select("team_id",
                    *[F.coalesce(c, F.lit(0)).cast("int").alias(c)
                      for c in ("games", "wins", "losses", "draws")],
                    F.col("score_differential").cast("int").alias("score_differential")))
