"""Scores of teams by whom they beat.

Every game passes a share of the loser's score on to the winner: a team splits its
score evenly over the games it lost, so beating a team that seldom loses counts most.
Teams that never lost split theirs over all teams. The scores are what stays the same
under this rule; they are found by applying it again and again.

Games are reduced to one weighted row per winner and loser and stored once. A step joins
them with the scores and sums per winner, so no task sees more than its part of them. The
scores are shuffled, not broadcast: a broadcast would pass all of them through the driver
in every step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.ratings import won_games
from courtside.session import checkpoint_root

#: Share of a score that comes from games; the rest is equal for all.
DAMPING = 0.85
#: The largest relative change of any score in the last step.
TOLERANCE = 1e-11
#: A step shrinks the error by the damping at least, so even chains of wins need far fewer.
MAX_STEPS = 1000


def win_network_scores(teams: DataFrame, games: DataFrame, max_steps: int = MAX_STEPS) -> DataFrame:
    """(team_id, score) per team; scores sum to 1.

    Counts games with a winner between two different known teams. Raises if the scores
    still change after ``max_steps`` steps.
    """
    checkpoint_root(teams.sparkSession)
    home_won = F.col("won") == 1
    beaten = won_games(teams, games).groupBy(
        F.when(home_won, F.col("home_team_id")).otherwise(F.col("away_team_id")).alias("winner"),
        F.when(home_won, F.col("away_team_id")).otherwise(F.col("home_team_id")).alias("loser"),
    ).agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    lost = beaten.groupBy("loser").agg(F.sum("n").alias("lost"))
    shares = (beaten.join(lost, "loser").select("winner", "loser", (F.col("n") / F.col("lost")).alias("share"))
              .repartition("loser").checkpoint(eager=True))

    nodes = (teams.select(F.col("id").alias("team_id")).distinct()
             .join(lost.withColumnRenamed("loser", "team_id"), "team_id", "left")
             .select("team_id", F.col("lost").isNull().alias("unbeaten")).checkpoint(eager=True))
    totals = nodes.agg(F.count(F.lit(1)).alias("n"), F.count_if("unbeaten").alias("unbeaten")).first()
    n = totals["n"]
    scores = nodes.withColumn("score", F.lit(1.0) / F.lit(max(n, 1)))
    spread = totals["unbeaten"] / max(n, 1)
    for _ in range(max_steps):
        if not n:
            break
        won = (shares.join(scores.select(F.col("team_id").alias("loser"), "score").hint("shuffle_hash"), "loser")
               .groupBy(F.col("winner").alias("team_id")).agg(F.sum(F.col("share") * F.col("score")).alias("won")))
        base = (1 - DAMPING + DAMPING * spread) / n
        moved = (scores.withColumnRenamed("score", "before").join(won.hint("shuffle_hash"), "team_id", "left")
                 .withColumn("score", F.lit(base) + F.lit(DAMPING) * F.coalesce("won", F.lit(0.0)))
                 .drop("won").checkpoint(eager=True))
        step = moved.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.col("score")).alias("change"),
                         F.sum(F.when(F.col("unbeaten"), F.col("score"))).alias("spread")).first()
        scores, spread = moved.drop("before"), step["spread"] or 0.0
        if step["change"] <= TOLERANCE:
            break
    else:
        raise RuntimeError("the scores did not settle")
    return scores.select("team_id", "score")
