"""Past rankings as they were known at the time, beside those that today's results give.

A month's ranking counts the games up to the month's end. What was known of a game
changed whenever the feed brought a later record of it. Each state of a game therefore
counts from one month on and until another, so it enters its teams' totals as one change
where it starts to count and an opposite one where it stops. Running totals of these
changes give every month's standings, and no game is repeated for each month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.history import BEFORE_FEED, month_of
from courtside.operators.ranking import game_sides, number_teams, with_points
from courtside.operators.upsert import latest_by_key


def game_states(games: DataFrame, game_feed: DataFrame, first_month: dt.date) -> DataFrame:
    """Each state of each game with the months in which it was the one known.

    ``known`` is the first month at whose end the state held, ``until`` the month at
    whose end a later one did (NULL: none), ``current`` whether it holds today.
    Stored games count as known from ``first_month`` on. Each game first keeps one
    record per month, so the windows see a short list whatever the size of the feed.
    """
    columns = games.columns
    stored = games.select(*columns, F.lit(BEFORE_FEED).alias("seq"), F.lit(first_month).alias("known"))
    landed = game_feed.select(*columns, "seq", F.greatest(month_of(F.col("fetched_at")), F.lit(first_month)).alias("known"))
    monthly = latest_by_key(stored.unionByName(landed), ["id", "known"], [*columns, "seq", "known"], "seq")
    per_game = Window.partitionBy("id")
    in_time = per_game.orderBy("known")
    newest = monthly.withColumn("_newest", F.max("seq").over(in_time)).withColumn("_last", F.max("seq").over(per_game))
    # A record that landed late but stands earlier in the feed never held.
    held = newest.where(F.col("seq") == F.col("_newest"))
    return held.select(*columns, "known", F.lead("known").over(in_time).alias("until"), (F.col("seq") == F.col("_last")).alias("current"))


def ranking_restatements(teams: DataFrame, games: DataFrame, game_feed: DataFrame,
                         first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Per month and team: rank and points as known at the month's end, and as known now.

    A game without a date counts in no month.
    """
    states = game_states(games, game_feed, first_month).where(F.col("game_date") <= F.last_day(F.lit(last_month)))
    played = F.greatest(F.trunc("game_date", "month"), F.lit(first_month))
    starts = F.greatest(played, F.col("known"))
    counted = F.col("until").isNull() | (starts < F.col("until"))

    def change(now: bool, month, sign: int, applies):
        return F.when(applies, F.struct(F.lit(now).alias("now"), month.alias("month"), F.lit(sign).alias("sign")))

    changes = F.array_compact(F.array(
        change(False, starts, 1, counted),
        change(False, F.col("until"), -1, counted & F.col("until").isNotNull()),
        change(True, played, 1, F.col("current"))))
    sides = game_sides(states.withColumn("changes", changes), keep=("changes",))
    monthly = (sides.select("team_id", "won", "lost", "margin", F.inline("changes"))
               .groupBy("now", "team_id", "month").agg(
                   F.sum(F.col("won").cast("int") * F.col("sign")).alias("wins"),
                   F.sum(F.col("lost").cast("int") * F.col("sign")).alias("losses"),
                   F.sum(F.col("margin") * F.col("sign")).alias("margin"),
                   F.sum(F.when(F.col("margin").isNotNull(), F.col("sign"))).alias("scored")))
    months = F.sequence(F.lit(first_month), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))
    grid = (teams.select(F.col("id").alias("team_id"), F.explode(months).alias("month"))
            .select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("now")))
    upto = Window.partitionBy("now", "team_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)

    def total(name: str):
        return F.coalesce(F.sum(name).over(upto), F.lit(0))

    standings = grid.join(monthly, ["now", "team_id", "month"], "left").select(
        "now", "month", "team_id", total("wins").cast("int").alias("wins"), total("losses").cast("int").alias("losses"),
        F.when(total("scored") > 0, total("margin")).alias("score_differential"))
    ranked = number_teams(with_points(standings), partition_by=("now", "month"))
    picked = [F.max(F.when(F.col("now") == now, F.col(name))).alias(f"{name}_{label}")
              for now, label in ((False, "then"), (True, "now")) for name in ("rank", "points")]
    return ranked.groupBy("month", "team_id").agg(*picked)
