"""History jobs: team versions over time, past rankings with the names then in force, and runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import restatements, streaks
from courtside.operators.history import in_force_by_month, record_versions
from courtside.plans.standings import (
    HISTORY_FIRST_MONTH, HISTORY_LAST_MONTH, MONTHLY_RANKING_HISTORY_SQL, monthly_ranking_history,
)
from courtside.sources.tables import read_table


def team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every team with the time it held."""
    return record_versions(read_table(spark, data_dir, "teams"), read_table(spark, data_dir, "team_feed"))


def ranking_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's ranking with the name and city every team had at that month's end."""
    named = in_force_by_month(monthly_ranking_history(spark, data_dir), team_history(spark, data_dir), ["name", "city"])
    return named.select("month", "rank", "team_id", "version", "name", "city", "wins", "losses", "points", "score_differential")


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's longest winning and losing runs, and the run it is on now."""
    return streaks.team_streaks(read_table(spark, data_dir, "teams"), read_table(spark, data_dir, "games"))


def ranking_restatements(spark: SparkSession, data_dir: str, first_month: dt.date = HISTORY_FIRST_MONTH,
                         last_month: dt.date = HISTORY_LAST_MONTH) -> DataFrame:
    """Each month-end ranking as it was known then, beside the one that today's results give."""
    teams, games, feed = (read_table(spark, data_dir, name) for name in ("teams", "games", "game_feed"))
    return restatements.ranking_restatements(teams, games, feed, first_month, last_month)


TEAM_HISTORY_SQL = """
WITH records AS (
    SELECT id, NULL AS seq, NULL AS fetched_at, name, city, primary_color FROM teams
    UNION ALL
    SELECT DISTINCT id, seq, fetched_at, name, city, primary_color FROM team_feed WHERE id IS NOT NULL
),
compared AS (
    SELECT *, row_number() OVER w = 1
           OR name IS DISTINCT FROM lag(name) OVER w OR city IS DISTINCT FROM lag(city) OVER w
           OR primary_color IS DISTINCT FROM lag(primary_color) OVER w AS starts
    FROM records WINDOW w AS (PARTITION BY id ORDER BY seq NULLS FIRST)
)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, name, city, primary_color,
       fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM compared WHERE starts WINDOW w AS (PARTITION BY id ORDER BY seq NULLS FIRST)"""

RANKING_WITH_NAMES_SQL = f"""
WITH versions AS ({TEAM_HISTORY_SQL}),
history AS ({MONTHLY_RANKING_HISTORY_SQL})
SELECT h.month, h.rank, h.team_id, v.version, v.name, v.city, h.wins, h.losses, h.points,
       h.score_differential
FROM history h JOIN versions v ON v.id = h.team_id
 AND (v.valid_from IS NULL OR v.valid_from < timezone('UTC', CAST(h.month + INTERVAL 1 MONTH AS TIMESTAMP)))
QUALIFY row_number() OVER (PARTITION BY h.month, h.team_id ORDER BY v.version DESC) = 1"""


TEAM_STREAKS_SQL = """
WITH played AS (
    SELECT * FROM games WHERE home_team_score IS NOT NULL AND away_team_score IS NOT NULL
      AND home_team_id IS DISTINCT FROM away_team_id
),
sides AS (
    SELECT home_team_id AS team_id, id, game_date, sign(home_team_score - away_team_score) AS r FROM played
    UNION ALL
    SELECT away_team_id, id, game_date, sign(away_team_score - home_team_score) FROM played
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY game_date, id)
            - row_number() OVER (PARTITION BY team_id, r ORDER BY game_date, id) AS island
    FROM sides WHERE team_id IS NOT NULL
),
runs AS (
    SELECT team_id, r, count(*) AS n, min(game_date) AS first, max(game_date) AS last, max((game_date, id)) AS newest
    FROM placed GROUP BY team_id, r, island
),
wins AS (SELECT * FROM runs WHERE r = 1 QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY n DESC, newest) = 1),
losses AS (SELECT * FROM runs WHERE r = -1 QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY n DESC, newest) = 1),
latest AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY newest DESC) = 1)
SELECT t.id AS team_id, coalesce(w.n, 0), w.first, w.last, coalesce(l.n, 0), l.first, l.last,
       CAST(coalesce(c.r * c.n, 0) AS INTEGER)
FROM teams t LEFT JOIN wins w ON w.team_id = t.id LEFT JOIN losses l ON l.team_id = t.id
LEFT JOIN latest c ON c.team_id = t.id"""

# Every month's games table is built anew, once from what had landed and once from the whole feed.
RANKING_RESTATEMENTS_SQL = """
WITH months AS (
    SELECT CAST(m AS DATE) AS month, CAST(m + INTERVAL 1 MONTH AS DATE) AS next_month, late
    FROM generate_series(DATE '2025-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) g(m), (VALUES (false), (true)) v(late)
),
records AS (
    SELECT *, NULL AS seq, NULL AS fetched_at FROM games
    UNION ALL BY NAME
    SELECT DISTINCT * EXCLUDE (timestamp) FROM game_feed WHERE id IS NOT NULL
),
known AS (
    SELECT m.*, r.* FROM months m
    JOIN records r ON late OR fetched_at IS NULL OR fetched_at < timezone('UTC', CAST(next_month AS TIMESTAMP))
    QUALIFY row_number() OVER (PARTITION BY month, late, id ORDER BY seq DESC NULLS LAST) = 1
),
sides AS (
    SELECT month, late, home_team_id AS team_id, home_team_score AS own, away_team_score AS other,
           coalesce(home_team_id = away_team_id, false) AS self_game
    FROM known WHERE game_date < next_month
    UNION ALL
    SELECT month, late, away_team_id, away_team_score, home_team_score, false
    FROM known WHERE game_date < next_month AND away_team_id IS DISTINCT FROM home_team_id
),
totals AS (
    SELECT month, late, team_id, sum(CAST(own AS BIGINT) - other) AS d,
           2 * count(*) FILTER (WHERE own > other OR (self_game AND own < other))
           + count(*) FILTER (WHERE own < other OR (self_game AND own > other)) AS points
    FROM sides GROUP BY ALL
),
ranked AS (
    SELECT m.month, m.late, t.id AS team_id, coalesce(points, 0) AS points,
           row_number() OVER (PARTITION BY m.month, m.late ORDER BY coalesce(points, 0) DESC, d DESC NULLS FIRST, t.id) AS rank
    FROM months m CROSS JOIN teams t LEFT JOIN totals x ON x.month = m.month AND x.late = m.late AND x.team_id = t.id
)
SELECT a.month, a.team_id, a.rank AS rank_then, CAST(a.points AS INTEGER) AS points_then,
       b.rank AS rank_now, CAST(b.points AS INTEGER) AS points_now
FROM ranked a JOIN ranked b ON a.month = b.month AND a.team_id = b.team_id AND NOT a.late AND b.late"""
