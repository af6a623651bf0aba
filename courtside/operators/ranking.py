"""Standings and the power ranking.

Each game is split into one row per participating side (home, and away
unless it is a self-game), so a team joins its games by equality instead of
a join on "home OR away", which Spark can only run as a nested loop. Sides
are aggregated per team before meeting the teams table, so only one partial
row per team and task crosses the shuffle, however many games a hot team has.

Rules:
* a win or loss needs both scores and a strict difference; draws count neither;
* a self-game (home = away) counts once: with unequal scores it is both a win
  and a loss, and its margin is home minus away;
* a NULL team id or an id missing from teams pairs with nothing;
* the differential is NULL when no counted game has both scores;
* points are 2 per win plus 1 per loss; ranks order points descending, then
  differential descending with NULL first, then team id ascending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.scoring import ranking_points
from courtside.operators.ordinal import ordinal

RANKING_COLUMNS = ["rank", "team_id", "team_name", "wins", "losses", "points",
                   "score_differential"]


def game_sides(games: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (game, participating team): team_id, won, lost, margin.

    ``keep`` names game columns to carry along.
    """
    home, away = F.col("home_team_id"), F.col("away_team_id")
    hs = F.col("home_team_score").cast("long")
    aw = F.col("away_team_score").cast("long")
    self_game = F.coalesce(home == away, F.lit(False))
    both = hs.isNotNull() & aw.isNotNull()
    home_side = F.struct(
        home.alias("team_id"),
        (both & ((hs > aw) | (self_game & (hs < aw)))).alias("won"),
        (both & ((hs < aw) | (self_game & (hs > aw)))).alias("lost"),
        (hs - aw).alias("margin"))
    away_side = F.struct(
        F.when(~self_game, away).alias("team_id"),
        (both & (aw > hs)).alias("won"),
        (both & (aw < hs)).alias("lost"),
        (aw - hs).alias("margin"))
    return (games.select(*keep, F.inline(F.array(home_side, away_side)))
            .where(F.col("team_id").isNotNull()))


def side_totals(sides: DataFrame, by: tuple[str, ...] = ("team_id",)) -> DataFrame:
    """Wins, losses and summed margin per group of side rows."""
    return sides.groupBy(*by).agg(
        F.count_if("won").alias("wins"),
        F.count_if("lost").alias("losses"),
        F.sum("margin").alias("score_differential"))


def team_stats(teams: DataFrame, games: DataFrame) -> DataFrame:
    """One row per team: team_id, team_name, wins, losses, score_differential."""
    totals = side_totals(game_sides(games))
    return (teams.select(F.col("id").alias("team_id"), F.col("name").alias("team_name"))
            .join(totals, "team_id", "left")
            .select("team_id", "team_name",
                    F.coalesce("wins", F.lit(0)).cast("int").alias("wins"),
                    F.coalesce("losses", F.lit(0)).cast("int").alias("losses"),
                    F.col("score_differential").cast("int").alias("score_differential")))


def with_points(stats: DataFrame) -> DataFrame:
    return stats.withColumn("points", ranking_points(F.col("wins"), F.col("losses")).cast("int"))


def rank_order() -> list:
    """Points descending, differential descending with NULL first, team id."""
    return [F.col("points").desc(), F.col("score_differential").desc_nulls_first(),
            F.col("team_id").asc()]


def number_teams(standing: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Number teams with points 1..N by the ranking order (per ``partition_by`` group)."""
    ranked = ordinal(standing, rank_order(), "rank", partition_by)
    return ranked.withColumn("rank", F.col("rank").cast("long"))


def rank_teams(stats: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """``number_teams`` for wins and losses, from which points follow."""
    return number_teams(with_points(stats), partition_by)


def power_ranking(teams: DataFrame, games: DataFrame) -> DataFrame:
    """Every team ranked once, 1..N."""
    return rank_teams(team_stats(teams, games)).select(*RANKING_COLUMNS)


def top_teams(teams: DataFrame, games: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the power ranking, in rank order.

    A distributed top-k: each task keeps its best ``n`` rows, so no full sort
    and no global numbering is needed.
    """
    best = with_points(team_stats(teams, games)).orderBy(*rank_order()).limit(n)
    # At most n rows remain, so one window partition is bounded by n.
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*rank_order())).cast("long"))
    return ranked.select(*RANKING_COLUMNS).orderBy("rank")


def team_games(teams: DataFrame, games: DataFrame) -> DataFrame:
    """Each team with every game it played, home or away; a team without
    games keeps one row with NULL game columns."""
    game_cols = ("id", "game_date", "home_team_id", "away_team_id",
                 "home_team_score", "away_team_score")
    sides = game_sides(games, keep=game_cols).select("team_id", *game_cols)
    named = teams.select(F.col("id").alias("team_id"), F.col("name").alias("team_name"))
    # An inner join lets Spark split a team with very many games over several tasks.
    idle = named.join(sides.select("team_id").distinct(), "team_id", "left_anti")
    return (named.join(sides, "team_id").unionByName(idle, allowMissingColumns=True)
            .select("team_id", "team_name", F.col("id").alias("game_id"), "game_date",
                    "home_team_id", "away_team_id", "home_team_score", "away_team_score"))
