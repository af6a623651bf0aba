"""The ranking with equal points split by the games among the tied teams.

Each round gives every team points for its games against teams it is still level with,
and adds them to its list of results. Teams with equal lists stay level, and the next
round counts only the games among these. The lists sort as the ranking does, so a round
is two equality joins on the games reduced to one row per pair of teams, and nothing
is gathered per group, however many teams are level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.scoring import ranking_points
from courtside.operators.ordinal import ordinal
from courtside.operators.ranking import power_ranking
from courtside.session import checkpoint_root


def points_by_rival(games: DataFrame) -> DataFrame:
    """(team_id, rival_id, points) of each team's decided games against each other team."""
    home, away = F.col("home_team_id"), F.col("away_team_id")
    won, lost = (F.col("home_team_score") > F.col("away_team_score"), F.col("home_team_score") < F.col("away_team_score"))
    sides = games.where((home != away) & (won | lost)).select(F.inline(F.array(
        F.struct(home.alias("team_id"), away.alias("rival_id"), won.alias("won")),
        F.struct(away.alias("team_id"), home.alias("rival_id"), lost.alias("won")))))
    return sides.groupBy("team_id", "rival_id").agg(
        ranking_points(F.count_if("won"), F.count_if(~F.col("won"))).alias("points"))


def _still_level(pairs: DataFrame, results: DataFrame) -> DataFrame:
    """The pairs whose two teams have equal results."""
    own = results.select("team_id", "results")
    rival = results.select(F.col("team_id").alias("rival_id"), F.col("results").alias("rival_results"))
    return (pairs.join(own, "team_id").join(rival, "rival_id")
            .where(F.col("results") == F.col("rival_results")).select("team_id", "rival_id", "points"))


def head_to_head_ranking(teams: DataFrame, games: DataFrame) -> DataFrame:
    """Every team ranked 1..N: by points, then by points from games among the teams level
    with it, again and again until no group splits, then by differential (NULL first) and id.

    Returns rank, team_id, points, score_differential and power_rank, the team's rank
    without this rule.
    """
    checkpoint_root(teams.sparkSession)
    standing = power_ranking(teams, games).select(
        "team_id", "points", "score_differential", F.col("rank").alias("power_rank")).checkpoint(eager=True)
    results = standing.select("team_id", F.array(F.col("points").cast("long")).alias("results"))
    pairs, groups, before = points_by_rival(games), results.select("results").distinct().count(), 0
    while groups != before:
        pairs = _still_level(pairs, results).checkpoint(eager=True)
        if pairs.isEmpty():
            break
        among = pairs.groupBy("team_id").agg(F.sum("points").alias("among"))
        results = (results.join(among, "team_id", "left")
                   .select("team_id", F.concat("results", F.array(F.coalesce("among", F.lit(0)).cast("long"))).alias("results"))
                   .checkpoint(eager=True))
        before, groups = groups, results.select("results").distinct().count()
    order = [F.col("results").desc(), F.col("score_differential").desc_nulls_first(), F.col("team_id").asc()]
    ranked = ordinal(standing.join(results, "team_id"), order, "rank")
    return ranked.select(F.col("rank").cast("long").alias("rank"), "team_id", "points", "score_differential", "power_rank")
