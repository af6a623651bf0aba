"""Score forecasts for stored games not yet played.

Each team's past scoring is summarised as average points scored and allowed
over its decided games. A game's forecast combines the home side's attack
with the away side's defence (and the reverse) around the league's average
home and away scores:

    home = league_home + w_h (home attack - league mean) + w_a (away defence - league mean)

and symmetrically for the away score. The weights shrink each team's
deviation by how much of it is real (empirical Bayes): with between-team
variance tau^2 of true team means and per-game variance s^2, a team with n
games gets w = tau^2 / (tau^2 + s^2 / n). When the spread of team averages is
no larger than sampling noise, tau^2 = 0 and the forecast is the league
average. A team with no decided game counts as league average.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.ratings import rated_games


def team_scoring(decided: DataFrame) -> DataFrame:
    """Per team: games, and mean and variance of points scored and allowed."""
    sides = decided.select(F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"),
                 F.col("home_team_score").alias("scored"),
                 F.col("away_team_score").alias("allowed")),
        F.struct(F.col("away_team_id").alias("team_id"),
                 F.col("away_team_score").alias("scored"),
                 F.col("home_team_score").alias("allowed")))))
    return sides.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("scored").alias("attack"), F.avg("allowed").alias("defence"),
        F.var_samp("scored").alias("attack_var"), F.var_samp("allowed").alias("defence_var"))


def _shrinkage(scoring: DataFrame, mean_col: str, var_col: str) -> tuple[float, float]:
    """(tau^2, s^2): between-team variance of true means and per-game variance."""
    row = scoring.agg(F.var_samp(mean_col).alias("spread"),
                      F.avg(F.col(var_col) / F.col("n")).alias("noise"),
                      F.avg(var_col).alias("within")).first()
    spread, noise, within = (row["spread"] or 0.0), (row["noise"] or 0.0), (row["within"] or 0.0)
    return max(spread - noise, 0.0), within


def score_forecast(teams: DataFrame, games: DataFrame) -> DataFrame:
    """id, game_date, teams and forecast home and away scores of unplayed games."""
    decided = rated_games(teams, games)
    league = decided.agg(F.avg("home_team_score").alias("lh"),
                         F.avg("away_team_score").alias("la")).first()
    lh = float(league["lh"]) if league["lh"] is not None else 0.0
    la = float(league["la"]) if league["la"] is not None else 0.0
    mean = (lh + la) / 2.0
    scoring = team_scoring(decided)
    tau_att, s_att = _shrinkage(scoring, "attack", "attack_var")
    tau_def, s_def = _shrinkage(scoring, "defence", "defence_var")

    def weight(tau: float, s2: float) -> F.Column:
        if tau == 0.0:
            return F.lit(0.0)
        return F.lit(tau) / (F.lit(tau) + F.lit(s2) / F.col("n"))

    scoring = scoring.select("team_id", "n",
                             (F.col("attack") - F.lit(mean)) * weight(tau_att, s_att),
                             (F.col("defence") - F.lit(mean)) * weight(tau_def, s_def))
    scoring = scoring.toDF("team_id", "n", "attack", "defence")
    unplayed = rated_games(teams, games, decided=False).where(
        F.col("home_team_score").isNull() & F.col("away_team_score").isNull())
    home = scoring.select(F.col("team_id").alias("home_team_id"),
                          F.col("attack").alias("h_att"), F.col("defence").alias("h_def"))
    away = scoring.select(F.col("team_id").alias("away_team_id"),
                          F.col("attack").alias("a_att"), F.col("defence").alias("a_def"))
    j = unplayed.join(home, "home_team_id", "left").join(away, "away_team_id", "left")

    def dev(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0.0))

    return j.select("id", "game_date", "home_team_id", "away_team_id",
                    (F.lit(lh) + dev("h_att") + dev("a_def")).alias("home_score_forecast"),
                    (F.lit(la) + dev("a_att") + dev("h_def")).alias("away_score_forecast"))
