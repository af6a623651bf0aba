"""Forecasts of games not seen, and chances of the final ranking."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
import os
import random
import subprocess
import sys

import numpy as np
import pytest

from courtside.operators import paired
from courtside.operators.odds import final_ranking_odds
from courtside.operators.ranking import power_ranking
from courtside.operators.ratings import home_win_model, season_forecasts
from courtside.schemas import GAMES, TEAMS
from courtside.session import checkpoint_root
from tests.fixtures import league


def fitted(games, teams):
    """Home advantage and strengths by Newton steps on the whole Hessian."""
    x = np.zeros(len(teams) + 1)
    rows = np.zeros((len(games), len(x)))
    for k, (_, _, home, away, *_) in enumerate(games):
        rows[k, [0, 1 + teams.index(home)]], rows[k, 1 + teams.index(away)] = 1, -1
    won = np.array([g[4] > g[5] for g in games], float)
    ridge = np.diag([0.0] + [1.0] * len(teams))
    for _ in range(50):
        p = 1 / (1 + np.exp(-rows @ x))
        x -= np.linalg.solve(rows.T * (p * (1 - p)) @ rows + ridge, rows.T @ (p - won) + ridge @ x)
    return x


def made_up_games(seed, seasons, teams, n):
    draw = random.Random(seed)
    games = []
    for k, season in enumerate(seasons * n):
        home, away = draw.sample(teams, 2)
        day = dt.date(season, 10, 1) + dt.timedelta(draw.randrange(365))
        games.append((k, day, home, away, draw.randrange(5) + (home < away), draw.randrange(5)))
    return games


def test_each_season_is_forecast_from_earlier_games(spark):
    teams = list(range(1, 7))
    games = made_up_games(4, [1999, 2022, 2023], teams, 60)
    table = spark.createDataFrame([(t, "x", "y", None) for t in teams], TEAMS)
    found = {r.season: r for r in season_forecasts(table, spark.createDataFrame(games, GAMES), [1999, 2022, 2023, 2024]).collect()}
    used = [(g, g[1].year - (g[1].month < 10)) for g in games if g[4] != g[5]]
    for season in (2022, 2023):
        train, test = [g for g, s in used if s < season], [g for g, s in used if s == season]
        x, share = fitted(train, teams), sum(g[4] > g[5] for g in train) / len(train)
        losses, base = [], []
        for _, _, home, away, a, b in test:
            p = 1 / (1 + math.exp(-(x[0] + x[1 + teams.index(home)] - x[1 + teams.index(away)])))
            losses.append(-math.log(p if a > b else 1 - p))
            base.append(-math.log(share if a > b else 1 - share))
        row = found[season]
        assert (row.train_games, row.test_games) == (len(train), len(test))
        expected = [np.mean(losses), np.mean([(1 - math.exp(-v)) ** 2 for v in losses]), np.mean(base)]
        assert [row.log_loss, row.brier, row.base_log_loss] == pytest.approx(expected, rel=1e-6)
    assert found[1999].log_loss is None and found[1999].train_games == 0 and found[2024].test_games == 0 and found[2024].brier is None


@pytest.mark.parametrize("cell_pairs", [4, 40, 1000])
def test_strengths_do_not_depend_on_blocks(spark, monkeypatch, cell_pairs):
    monkeypatch.setattr(paired, "CELL_PAIRS", cell_pairs)
    teams = list(range(1, 31))
    # Team 30 never plays, team 1 wins whatever it plays, and two leagues never meet.
    games = [g for g in made_up_games(8, [2022], teams[:-1], 400) if g[4] != g[5] and (g[2] < 12) == (g[3] < 12)]
    games = [(*g[:4], int(g[2] == 1), int(g[3] == 1)) if 1 in g[2:4] else g for g in games]
    table = spark.createDataFrame([(t, "x", "y", None) for t in teams], TEAMS)
    found = {r.term: r.value for r in home_win_model(table, spark.createDataFrame(games, GAMES)).collect()}
    x = fitted(games, teams)
    assert found == pytest.approx({"home": x[0], **{str(t): v for t, v in zip(teams, x[1:])}}, abs=1e-7)


def test_only_home_wins_leave_strengths_at_zero(spark):
    table = spark.createDataFrame([(t, "x", "y", None) for t in (1, 2, 3)], TEAMS)
    games = spark.createDataFrame([(1, dt.date(2022, 1, 1), 1, 2, 3, 1), (2, dt.date(2022, 1, 2), 2, 1, 3, 1)], GAMES)
    found = {r.term: r.value for r in home_win_model(table, games).collect()}
    assert found == {"home": math.inf, "1": 0, "2": 0, "3": 0}


FIT_MANY_TEAMS = """
import sys
from courtside.operators.ratings import home_win_model
from courtside.session import build_session
at = sys.argv[1]
spark = build_session("local[4]", conf={
    "spark.eventLog.enabled": "true", "spark.eventLog.compress": "false", "spark.eventLog.dir": f"file://{at}/log",
    "spark.checkpoint.dir": f"{at}/kept", "spark.sql.warehouse.dir": f"{at}/tables",
    "spark.sql.shuffle.partitions": "4", "spark.sql.autoBroadcastJoinThreshold": "-1"})
teams = spark.range(100_000)
games = spark.range(20_000).selectExpr(
    "id", "id % 700 AS home_team_id", "700 + id % 900 AS away_team_id",
    "id * 7919 % 11 AS home_team_score", "5 AS away_team_score")
home_win_model(teams, games).write.format("noop").mode("overwrite").save()
spark.stop()
"""


def test_strengths_stay_off_the_driver(tmp_path):
    (tmp_path / "log").mkdir()
    subprocess.run([sys.executable, "-c", FIT_MANY_TEAMS, str(tmp_path)], check=True, timeout=300)
    logs = [f for f in (tmp_path / "log").rglob("*") if f.is_file() and not f.name.startswith(("appstatus", "."))]
    ends = [json.loads(line) for f in logs for line in f.read_text().splitlines() if '"SparkListenerTaskEnd"' in line]
    assert ends
    # The strengths of all teams take 800,000 bytes.
    sizes = [e["Task Metrics"]["Result Size"] for e in ends]
    assert max(sizes) < 100_000


def test_odds_match_all_outcomes(spark):
    teams, games = league(spark)
    open_games = [(100, 1, 2, 0.7), (101, 2, 3, 0.5), (102, 3, 6, 0.2), (103, 5, 7, 0.9), (104, 3, 1, 0.4)]
    forecast = spark.createDataFrame(open_games, "id long, home_team_id long, away_team_id long, p_home double")
    now = {r.team_id: r for r in power_ranking(teams, games).collect()}
    rank, top = dict.fromkeys(now, 0.0), dict.fromkeys(now, 0.0)
    for outcome in itertools.product([True, False], repeat=len(open_games)):
        chance, points = 1.0, {t: r.points for t, r in now.items()}
        for home_wins, (_, home, away, p) in zip(outcome, open_games):
            chance *= p if home_wins else 1 - p
            points[home] += 1 + home_wins
            points[away] += 2 - home_wins
        order = sorted(now, key=lambda t: (-points[t], -math.inf if now[t].score_differential is None else -now[t].score_differential, t))
        for k, t in enumerate(order, 1):
            rank[t] += chance * k
    found = {r.team_id: r for r in final_ranking_odds(teams, games, forecast).collect()}
    assert all(abs(found[t].expected_rank - rank[t]) < 0.1 and found[t].top_ten == 1 for t in now)
    assert found[2].expected_points == pytest.approx(now[2].points + 1.3 + 1.5) and found[2].points_now == now[2].points
    again = final_ranking_odds(teams.repartition(5), games, forecast.repartition(3)).collect()
    assert {r.team_id: r.expected_rank for r in again} == {t: r.expected_rank for t, r in found.items()}
    settled = final_ranking_odds(teams, games, forecast.limit(0), draws=3).collect()
    assert {r.team_id: r.expected_rank for r in settled} == {t: r.rank for t, r in now.items()}


def test_odds_do_not_store_a_row_per_team_and_draw(spark):
    teams = spark.createDataFrame([(t, "x", "y", None) for t in range(1, 501)], TEAMS)
    forecast = spark.range(100).selectExpr("id", "id + 1 AS home_team_id", "id + 101 AS away_team_id", "0.5D AS p_home")

    def stored():
        folder = checkpoint_root(spark).removeprefix("file:")
        return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)

    before = stored()
    assert final_ranking_odds(teams, spark.createDataFrame([], GAMES), forecast).count() == 500
    # A million rows of one byte each would take more.
    assert stored() - before < 1_000_000
