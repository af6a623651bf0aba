"""Standings jobs: team records, ranking points and the power ranking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.scoring import report_line
from courtside.operators import ranking as rk
from courtside.operators import seasons, tiebreak
from courtside.sources.tables import read_table

# Parameters of the as-of ranking and the monthly ranking history.
AS_OF_DATE = dt.date(2025, 6, 30)
HISTORY_FIRST_MONTH = dt.date(2025, 1, 1)
HISTORY_LAST_MONTH = dt.date(2026, 6, 1)


def _teams_games(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "teams"), read_table(spark, data_dir, "games")


def team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team paired with every game it played, home or away."""
    return rk.team_games(*_teams_games(spark, data_dir))


def team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins, losses and score differential per team."""
    return rk.team_stats(*_teams_games(spark, data_dir))


def team_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_stats(spark, data_dir).select("team_id", "wins")


def team_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_stats(spark, data_dir).select("team_id", "losses")


def team_score_differential(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_stats(spark, data_dir).select("team_id", "score_differential")


def ranking_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins, losses and points (2 per win, 1 per loss) per team."""
    return rk.with_points(team_stats(spark, data_dir)).select(
        "team_id", "wins", "losses", "points")


def power_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team ranked 1..N by points, then differential (NULL first), then id."""
    return rk.power_ranking(*_teams_games(spark, data_dir))


def ranking_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking with equal points split by the games among the tied teams."""
    return tiebreak.head_to_head_ranking(*_teams_games(spark, data_dir))


def ranking_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best teams of the power ranking, in rank order."""
    return rk.top_teams(*_teams_games(spark, data_dir), n=10)


def ranking_as_of(spark: SparkSession, data_dir: str,
                  as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """The power ranking counting only games played on or before ``as_of``.

    The date filter reaches the Parquet scan of games.
    """
    teams, games = _teams_games(spark, data_dir)
    return rk.power_ranking(teams, games.where(F.col("game_date") <= F.lit(as_of)))


def monthly_ranking_history(spark: SparkSession, data_dir: str,
                            first_month: dt.date = HISTORY_FIRST_MONTH,
                            last_month: dt.date = HISTORY_LAST_MONTH) -> DataFrame:
    """The power ranking at the end of every month in a range.

    Side totals are computed once per (team, month of play), then summed into
    running totals per team; every month is ranked in one distributed
    numbering, restarting per month.
    """
    teams, games = _teams_games(spark, data_dir)
    last_day = F.last_day(F.lit(last_month))
    played = games.where(F.col("game_date") <= last_day)
    # Games before the first month count from the first month on.
    month_of = F.greatest(F.trunc("game_date", "month"), F.lit(first_month))
    sides = rk.game_sides(played.withColumn("month", month_of), keep=("month",))
    monthly = rk.side_totals(sides, by=("team_id", "month"))
    grid = teams.select(F.col("id").alias("team_id"), F.explode(F.sequence(
        F.lit(first_month), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    upto = Window.partitionBy("team_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0)
    stats = (grid.join(monthly, ["team_id", "month"], "left")
             .select("team_id", "month",
                     F.sum(F.coalesce("wins", F.lit(0))).over(upto).cast("int").alias("wins"),
                     F.sum(F.coalesce("losses", F.lit(0))).over(upto).cast("int").alias("losses"),
                     F.sum("score_differential").over(upto).cast("int")
                     .alias("score_differential")))
    ranked = rk.rank_teams(stats, partition_by=("month",))
    return ranked.select("month", "rank", "team_id", "wins", "losses", "points",
                         "score_differential")


def ranking_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ranking in ascending rank order."""
    return read_table(spark, data_dir, "ranking_snapshot").orderBy("rank")


def report(ranking: DataFrame) -> DataFrame:
    """One log line per rank, in rank order."""
    return ranking.select("rank", report_line(
        F.col("rank"), F.col("team_name"), F.col("team_id"), F.col("points"),
        F.col("score_differential")).alias("line")).orderBy("rank")


def ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ranking rendered as readable lines."""
    return report(read_table(spark, data_dir, "ranking_snapshot"))


def ranking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each team moved between the stored ranking and a fresh one."""
    old = (read_table(spark, data_dir, "ranking_snapshot")
           .groupBy("team_id")
           .agg(F.min_by(F.struct("rank", "points"), "rank").alias("o"))
           .select("team_id", F.col("o.rank").alias("old_rank"),
                   F.col("o.points").alias("old_points")))
    new = power_ranking(spark, data_dir).select(
        "team_id", F.col("rank").alias("new_rank"), F.col("points").alias("new_points"))
    return (old.join(new, "team_id", "full")
            .select("team_id", "old_rank", "new_rank",
                    (F.col("old_rank") - F.col("new_rank")).alias("moved"),
                    "old_points", "new_points"))


# Reference SQL (DuckDB) for the standings jobs. Each game gives one row per
# participating side; a self-game gives only its home row.
_SIDES_SQL = """
sides AS (
    SELECT id AS game_id, home_team_id AS team_id,
           home_team_score AS own, away_team_score AS other,
           coalesce(home_team_id = away_team_id, false) AS self_game
    FROM games WHERE home_team_id IS NOT NULL
    UNION ALL
    SELECT id, away_team_id, away_team_score, home_team_score, false
    FROM games
    WHERE away_team_id IS NOT NULL AND away_team_id IS DISTINCT FROM home_team_id
),
totals AS (
    SELECT team_id,
           count(*) FILTER (WHERE own > other OR (self_game AND own < other)) AS w,
           count(*) FILTER (WHERE own < other OR (self_game AND own > other)) AS l,
           sum(CAST(own AS BIGINT) - other) AS d
    FROM sides GROUP BY team_id
),
stats AS (
    SELECT t.id AS team_id, t.name AS team_name,
           CAST(coalesce(x.w, 0) AS INTEGER) AS wins,
           CAST(coalesce(x.l, 0) AS INTEGER) AS losses,
           CAST(x.d AS INTEGER) AS score_differential,
           CAST(2 * coalesce(x.w, 0) + coalesce(x.l, 0) AS INTEGER) AS points
    FROM teams t LEFT JOIN totals x ON x.team_id = t.id
)"""

TEAM_STATS_SQL = f"""WITH {_SIDES_SQL}
SELECT team_id, team_name, wins, losses, score_differential FROM stats"""

TEAM_WINS_SQL = f"WITH {_SIDES_SQL} SELECT team_id, wins FROM stats"
TEAM_LOSSES_SQL = f"WITH {_SIDES_SQL} SELECT team_id, losses FROM stats"
TEAM_SCORE_DIFFERENTIAL_SQL = f"WITH {_SIDES_SQL} SELECT team_id, score_differential FROM stats"
RANKING_POINTS_SQL = f"WITH {_SIDES_SQL} SELECT team_id, wins, losses, points FROM stats"

POWER_RANKING_SQL = f"""WITH {_SIDES_SQL}
SELECT CAST(row_number() OVER (ORDER BY points DESC, score_differential DESC NULLS FIRST,
                                        team_id) AS BIGINT) AS rank,
       team_id, team_name, wins, losses, points, score_differential
FROM stats"""



def power_ranking_sql(teams: str = "teams", games: str = "games", prefix: str = "") -> str:
    """The power ranking SQL over other team and game relations.

    ``prefix`` holds extra CTE definitions (ending with a comma) that define them.
    """
    body = POWER_RANKING_SQL.replace("FROM games", f"FROM {games}").replace(
        "FROM teams t", f"FROM {teams} t")
    return body.replace("WITH ", f"WITH {prefix}", 1)


RANKING_TOP_TEN_SQL = f"""SELECT * FROM ({POWER_RANKING_SQL}) WHERE rank <= 10 ORDER BY rank"""

RANKING_AS_OF_SQL = POWER_RANKING_SQL.replace(
    "FROM games WHERE home_team_id IS NOT NULL",
    "FROM games WHERE home_team_id IS NOT NULL AND game_date <= DATE '2025-06-30'").replace(
    "WHERE away_team_id IS NOT NULL AND",
    "WHERE game_date <= DATE '2025-06-30' AND away_team_id IS NOT NULL AND")

TEAM_GAMES_SQL = """
WITH sides AS (
    SELECT home_team_id AS team_id, * FROM games WHERE home_team_id IS NOT NULL
    UNION ALL
    SELECT away_team_id, * FROM games
    WHERE away_team_id IS NOT NULL AND away_team_id IS DISTINCT FROM home_team_id
)
SELECT t.id AS team_id, t.name AS team_name, s.id AS game_id, s.game_date,
       s.home_team_id, s.away_team_id, s.home_team_score, s.away_team_score
FROM teams t LEFT JOIN sides s ON s.team_id = t.id"""

MONTHLY_RANKING_HISTORY_SQL = """
WITH months AS (
    SELECT CAST(m AS DATE) AS month, CAST(last_day(m) AS DATE) AS month_end
    FROM generate_series(DATE '2025-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) g(m)
),
sides AS (
    SELECT game_date, home_team_id AS team_id, home_team_score AS own,
           away_team_score AS other, coalesce(home_team_id = away_team_id, false) AS self_game
    FROM games WHERE home_team_id IS NOT NULL
    UNION ALL
    SELECT game_date, away_team_id, away_team_score, home_team_score, false
    FROM games
    WHERE away_team_id IS NOT NULL AND away_team_id IS DISTINCT FROM home_team_id
),
totals AS (
    SELECT m.month, s.team_id,
           count(*) FILTER (WHERE own > other OR (self_game AND own < other)) AS w,
           count(*) FILTER (WHERE own < other OR (self_game AND own > other)) AS l,
           sum(CAST(own AS BIGINT) - other) AS d
    FROM months m JOIN sides s ON s.game_date <= m.month_end
    GROUP BY m.month, s.team_id
),
stats AS (
    SELECT m.month, t.id AS team_id,
           CAST(coalesce(x.w, 0) AS INTEGER) AS wins,
           CAST(coalesce(x.l, 0) AS INTEGER) AS losses,
           CAST(2 * coalesce(x.w, 0) + coalesce(x.l, 0) AS INTEGER) AS points,
           CAST(x.d AS INTEGER) AS score_differential
    FROM months m CROSS JOIN teams t
    LEFT JOIN totals x ON x.month = m.month AND x.team_id = t.id
)
SELECT month,
       CAST(row_number() OVER (PARTITION BY month ORDER BY points DESC,
            score_differential DESC NULLS FIRST, team_id) AS BIGINT) AS rank,
       team_id, wins, losses, points, score_differential
FROM stats"""

RANKING_ORDERED_SQL = "SELECT * FROM ranking_snapshot ORDER BY rank"

RANKING_REPORT_SQL = """
SELECT rank,
       'Rank ' || rank || ': ' || coalesce(team_name, 'None') || ' (ID: ' || team_id ||
       ') - Points: ' || points || ', Score Differential: ' ||
       coalesce(CAST(score_differential AS VARCHAR), 'None') AS line
FROM ranking_snapshot ORDER BY rank"""

RANKING_CHANGES_SQL = f"""
WITH fresh AS ({POWER_RANKING_SQL}),
old AS (
    SELECT team_id, rank AS old_rank, points AS old_points FROM (
        SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY rank) AS k
        FROM ranking_snapshot) WHERE k = 1
)
SELECT coalesce(o.team_id, f.team_id) AS team_id, o.old_rank, f.rank AS new_rank,
       o.old_rank - f.rank AS moved, o.old_points, f.points AS new_points
FROM old o FULL OUTER JOIN fresh f ON o.team_id = f.team_id"""


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records between every pair of teams that met."""
    return seasons.head_to_head(*_teams_games(spark, data_dir))


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The power ranking within every October-to-September season."""
    return seasons.season_standings(*_teams_games(spark, data_dir))


HEAD_TO_HEAD_SQL = """
WITH met AS (
    SELECT least(home_team_id, away_team_id) AS team_a,
           greatest(home_team_id, away_team_id) AS team_b,
           CASE WHEN home_team_id < away_team_id
                THEN CAST(home_team_score AS BIGINT) - away_team_score
                ELSE CAST(away_team_score AS BIGINT) - home_team_score END AS m
    FROM games
    WHERE home_team_id <> away_team_id
      AND home_team_id IN (SELECT id FROM teams) AND away_team_id IN (SELECT id FROM teams)
)
SELECT team_a, team_b, count(*) AS games, count(*) FILTER (WHERE m > 0) AS a_wins,
       count(*) FILTER (WHERE m < 0) AS b_wins, count(*) FILTER (WHERE m = 0) AS draws,
       sum(m) AS a_margin
FROM met GROUP BY team_a, team_b"""

SEASON_STANDINGS_SQL = """
WITH g AS (
    SELECT *, CAST(year(game_date) - CASE WHEN month(game_date) < 10 THEN 1 ELSE 0 END
                   AS INTEGER) AS season
    FROM games
),
sides AS (
    SELECT season, home_team_id AS team_id, home_team_score AS own,
           away_team_score AS other, coalesce(home_team_id = away_team_id, false) AS self_game
    FROM g WHERE home_team_id IS NOT NULL
    UNION ALL
    SELECT season, away_team_id, away_team_score, home_team_score, false
    FROM g WHERE away_team_id IS NOT NULL AND away_team_id IS DISTINCT FROM home_team_id
),
stats AS (
    SELECT season, team_id,
           CAST(count(*) FILTER (WHERE own > other OR (self_game AND own < other)) AS INTEGER)
               AS wins,
           CAST(count(*) FILTER (WHERE own < other OR (self_game AND own > other)) AS INTEGER)
               AS losses,
           CAST(sum(CAST(own AS BIGINT) - other) AS INTEGER) AS score_differential
    FROM sides WHERE team_id IN (SELECT id FROM teams) GROUP BY season, team_id
)
SELECT season,
       CAST(row_number() OVER (PARTITION BY season ORDER BY 2 * wins + losses DESC,
            score_differential DESC NULLS FIRST, team_id) AS BIGINT) AS rank,
       team_id, wins, losses, CAST(2 * wins + losses AS INTEGER) AS points, score_differential
FROM stats"""


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's record over its ten most recent decided games."""
    return seasons.team_form(*_teams_games(spark, data_dir), last=10)


TEAM_FORM_SQL = """
WITH sides AS (
    SELECT id, game_date, home_team_id AS team_id,
           CAST(home_team_score AS BIGINT) - away_team_score AS m,
           coalesce(home_team_id = away_team_id, false) AS self_game
    FROM games WHERE home_team_id IS NOT NULL
    UNION ALL
    SELECT id, game_date, away_team_id, CAST(away_team_score AS BIGINT) - home_team_score, false
    FROM games
    WHERE away_team_id IS NOT NULL AND away_team_id IS DISTINCT FROM home_team_id
),
recent AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY game_date DESC, id DESC) AS k
        FROM sides WHERE m IS NOT NULL) WHERE k <= 10
),
totals AS (
    SELECT team_id, count(*) AS games,
           count(*) FILTER (WHERE m > 0 OR (self_game AND m < 0)) AS wins,
           count(*) FILTER (WHERE m < 0 OR (self_game AND m > 0)) AS losses,
           count(*) FILTER (WHERE m = 0) AS draws, sum(m) AS d
    FROM recent GROUP BY team_id
)
SELECT t.id AS team_id, CAST(coalesce(x.games, 0) AS INTEGER) AS games,
       CAST(coalesce(x.wins, 0) AS INTEGER) AS wins,
       CAST(coalesce(x.losses, 0) AS INTEGER) AS losses,
       CAST(coalesce(x.draws, 0) AS INTEGER) AS draws, CAST(x.d AS INTEGER) AS score_differential
FROM teams t LEFT JOIN totals x ON x.team_id = t.id"""
