"""Winning and losing runs of each team.

Games are numbered by date and id. Whether a game starts a run, and how many runs
started before it, are running values per team in blocks of that numbering, so that a
team in a large part of all games spreads over tasks. Each run is then one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.feeds import prefix_before
from courtside.operators.ordinal import ordinal
from courtside.operators.ranking import game_sides


def team_streaks(teams: DataFrame, games: DataFrame) -> DataFrame:
    """Per team its longest winning and losing runs with their dates, and its current run.

    Only games between different teams with both scores count; a draw ends a run. Of
    equally long runs the earliest counts. ``current_run`` is negative for losses.
    """
    played = games.where("home_team_score IS NOT NULL AND away_team_score IS NOT NULL AND home_team_id IS DISTINCT FROM away_team_id")
    numbered = ordinal(played, [F.col("game_date").asc(), F.col("id").asc()], "_n")
    sides = game_sides(numbered, keep=("_n", "game_date")).withColumn("_result", F.signum("margin").cast("int"))
    sides = sides.withColumn("_game", F.struct("_n", "_result"))
    sides = prefix_before(sides, "_n", "_game", "_last", by=["team_id"])
    starts = F.col("_last").isNull() | (F.col("_last._result") != F.col("_result"))
    sides = sides.select("team_id", "_n", "game_date", "_result", starts.cast("int").alias("_starts")).checkpoint(eager=True)
    sides = prefix_before(sides, "_n", "_starts", "_earlier", by=["team_id"], total=True)
    run = F.coalesce("_earlier", F.lit(0)) + F.col("_starts")
    runs = sides.groupBy("team_id", "_result", run.alias("run")).agg(
        F.count(F.lit(1)).cast("int").alias("games"), F.min("game_date").alias("first"), F.max("game_date").alias("last"))

    def longest(result: int):
        return F.max(F.when(F.col("_result") == result, F.struct("games", -F.col("run"), "first", "last")))

    best = runs.groupBy("team_id").agg(longest(1).alias("w"), longest(-1).alias("l"),
                                       F.max_by(F.col("_result") * F.col("games"), "run").alias("current"))
    none = F.lit(0)
    return (teams.select(F.col("id").alias("team_id")).join(best, "team_id", "left")
            .select("team_id", F.coalesce("w.games", none).alias("longest_wins"), F.col("w.first").alias("wins_from"), F.col("w.last").alias("wins_to"),
                    F.coalesce("l.games", none).alias("longest_losses"), F.col("l.first").alias("losses_from"), F.col("l.last").alias("losses_to"),
                    F.coalesce("current", none).alias("current_run")))
