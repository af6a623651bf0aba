"""Analytics jobs: sketches, leagues, rating models, forecasts, demo schedules
and the published page feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import forecast, generate, graph, network, odds, ratings, sketches
from courtside.session import scratch_path
from courtside.sources import publish
from courtside.sources.tables import read_table

# Seed of the demo schedule job.
DEMO_SEED = 2024
# Seasons, by the year they start in, on which the home-win model is tested.
TESTED_SEASONS = (2022, 2023, 2024, 2025)


def _tg(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "teams"), read_table(spark, data_dir, "games")


def approx_distinct_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct opponents per team."""
    return sketches.approx_distinct_opponents(*_tg(spark, data_dir))


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team: margin count and approximate median and 90th percentile."""
    return sketches.margin_quantiles(*_tg(spark, data_dir))


def approx_hot_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams named in at least 1 % of game feed rows."""
    return sketches.hot_teams(read_table(spark, data_dir, "game_feed"))


def league_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leagues of teams connected through games."""
    return graph.league_components(*_tg(spark, data_dir))


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elo ratings from replaying decided games in date order."""
    return ratings.elo_ratings(*_tg(spark, data_dir))


def elo_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team's Elo rating at the end of every month."""
    return ratings.elo_history(*_tg(spark, data_dir))


def massey_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares ratings explaining score margins."""
    return ratings.massey_ratings(*_tg(spark, data_dir))


def strength_of_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean rating of the opponents each team met."""
    return ratings.strength_of_schedule(*_tg(spark, data_dir))


def win_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's score by whom it beat."""
    return network.win_network_scores(*_tg(spark, data_dir))


def home_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted team strengths and home advantage."""
    return ratings.home_win_model(*_tg(spark, data_dir))


def game_outcome_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-win probability of each undecided game."""
    return ratings.game_outcome_forecast(*_tg(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str,
                      seasons: Sequence[int] = TESTED_SEASONS) -> DataFrame:
    """Per season, the loss of the home-win model fitted to the games before it."""
    return ratings.season_forecasts(*_tg(spark, data_dir), seasons)


def final_ranking_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected points, expected rank and chance of the top ten once all games are decided."""
    teams, games = _tg(spark, data_dir)
    return odds.final_ranking_odds(teams, games, ratings.game_outcome_forecast(teams, games))


def score_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast scores of unplayed games from teams' past scoring."""
    return forecast.score_forecast(*_tg(spark, data_dir))


def generate_games(spark: SparkSession, data_dir: str, seed: int = DEMO_SEED,
                   n: int = 30) -> DataFrame:
    """A demo schedule of ``n`` games among the stored teams."""
    return generate.generate_games(read_table(spark, data_dir, "teams"), seed, n)


def publish_json_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored games as JSON pages of 100, written one text file per page."""
    pages = publish.json_pages(read_table(spark, data_dir, "games")).checkpoint(eager=True)
    publish.write_pages(pages, scratch_path(spark, "published-pages"))
    return pages


APPROX_DISTINCT_OPPONENTS_EXACT_SQL = """
WITH sides AS (
    SELECT home_team_id AS team_id, away_team_id AS opponent FROM games
    WHERE home_team_id IS NOT NULL AND away_team_id IS NOT NULL AND home_team_id <> away_team_id
    UNION ALL
    SELECT away_team_id, home_team_id FROM games
    WHERE home_team_id IS NOT NULL AND away_team_id IS NOT NULL AND home_team_id <> away_team_id
)
SELECT t.id AS team_id, CAST(count(DISTINCT s.opponent) AS DOUBLE) AS exact
FROM teams t LEFT JOIN sides s ON s.team_id = t.id GROUP BY t.id"""

LEAGUE_COMPONENTS_SQL = """
WITH RECURSIVE edges AS (
    SELECT DISTINCT least(home_team_id, away_team_id) AS a,
                    greatest(home_team_id, away_team_id) AS b
    FROM games
    WHERE home_team_id IS NOT NULL AND away_team_id IS NOT NULL AND home_team_id <> away_team_id
      AND home_team_id IN (SELECT id FROM teams) AND away_team_id IN (SELECT id FROM teams)
),
links AS (SELECT a AS x, b AS y FROM edges UNION SELECT b, a FROM edges),
reach(node, root) AS (
    SELECT id, id FROM teams
    UNION
    SELECT l.y, r.root FROM reach r JOIN links l ON l.x = r.node
),
labels AS (SELECT node, min(root) AS component_id FROM reach GROUP BY node)
SELECT node AS team_id, component_id,
       count(*) OVER (PARTITION BY component_id) AS size
FROM labels"""

APPROX_HOT_TEAMS_SQL = """
WITH named AS (
    SELECT home_team_id AS team_id FROM game_feed WHERE home_team_id IS NOT NULL
    UNION ALL
    SELECT away_team_id FROM game_feed
    WHERE away_team_id IS NOT NULL AND away_team_id IS DISTINCT FROM home_team_id
)
SELECT team_id, CAST(count(*) AS DOUBLE) AS estimate FROM named GROUP BY team_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM game_feed)"""
