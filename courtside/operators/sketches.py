"""Approximate summaries of games and feeds, built on mergeable aggregates.

HyperLogLog (``hll_sketch_agg``) and Greenwald-Khanna (``percentile_approx``)
buffers merge on the map side, so a team with a third of all games still sends
one small buffer per task through the shuffle. The distinct-count sketch starts
as a short list and grows with what it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.ranking import game_sides

# Binary logarithm of the distinct-count sketch's full size: a relative standard
# deviation of 0.8 %, so an error budget of 5 % is six standard deviations.
DISTINCT_LOG_SIZE = 14
# Rank accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def opponent_sides(games: DataFrame) -> DataFrame:
    """(team_id, opponent) per game side; self-games and NULL ids give nothing."""
    home, away = F.col("home_team_id"), F.col("away_team_id")
    both = games.where(home.isNotNull() & away.isNotNull() & (home != away))
    return both.select(F.inline(F.array(
        F.struct(home.alias("team_id"), away.alias("opponent")),
        F.struct(away.alias("team_id"), home.alias("opponent")))))


def approx_distinct_opponents(teams: DataFrame, games: DataFrame) -> DataFrame:
    """Per team, an estimate of its distinct opponents (0 when it has none)."""
    est = opponent_sides(games).groupBy("team_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("opponent", DISTINCT_LOG_SIZE)).alias("estimate"))
    return (teams.select(F.col("id").alias("team_id")).join(est, "team_id", "left")
            .select("team_id", F.coalesce("estimate", F.lit(0)).cast("double").alias("estimate")))


def margin_quantiles(teams: DataFrame, games: DataFrame) -> DataFrame:
    """Per team: n margins and approximate p50 and p90 (NULL when n = 0)."""
    margins = game_sides(games).where(F.col("margin").isNotNull())
    q = margins.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("margin", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"))
    return (teams.select(F.col("id").alias("team_id")).join(q, "team_id", "left")
            .select("team_id", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90")))


def hot_teams(feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Teams named in at least ``share`` of feed rows, with their row counts.

    A team counts once per row (a self-game once); every row counts, copies
    included. Counts are exact: partial counts per task collapse each team
    before the shuffle, which costs no more than a sketch when the teams are
    far fewer than the rows.
    """
    home, away = F.col("home_team_id"), F.col("away_team_id")
    named = feed.select(F.explode(F.array_distinct(F.array_compact(F.array(home, away))))
                        .alias("team_id"))
    total = feed.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    counts = named.groupBy("team_id").agg(F.count(F.lit(1)).alias("c"))
    return (counts.where(F.col("c") >= F.lit(share) * F.lit(total))
            .select("team_id", F.col("c").cast("double").alias("estimate")))
