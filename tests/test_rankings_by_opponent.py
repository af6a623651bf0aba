"""Rankings and ratings that depend on whom a team met."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest

from courtside.operators.network import win_network_scores
from courtside.operators.ratings import elo_history, elo_ratings, massey_ratings, strength_of_schedule
from courtside.operators.tiebreak import head_to_head_ranking
from courtside.plans import standings
from courtside.schemas import GAMES, TEAMS
from tests.conftest import data_root


def made_up_league(spark, n_teams, results):
    """Teams 1..n and games from (home, away, home score, away score), a week apart."""
    teams = spark.createDataFrame([(t, "x", "y", None) for t in range(1, n_teams + 1)], TEAMS)
    start = dt.date(2024, 1, 1)
    games = [(k, start + dt.timedelta(7 * k), *game) for k, game in enumerate(results)]
    return teams, spark.createDataFrame(games, GAMES), games


def random_results(seed, n_teams, n):
    draw = random.Random(seed)
    ids = [*range(1, n_teams + 1), 99, None]  # 99 is not stored
    return [(draw.choice(ids), draw.choice(ids), draw.choice([None, 1, 2, 3]), draw.choice([1, 2, 3])) for _ in range(n)]


def ranked(rows, games):
    """Team ids in order, by the rule as stated: regroup until no group splits."""
    def split(group):
        points = dict.fromkeys(group, 0)
        for home, away, a, b in games:
            if home != away and home in points and away in points and a is not None and a != b:
                points[home] += 2 if a > b else 1
                points[away] += 2 if b > a else 1
        values = sorted(set(points.values()), reverse=True)
        if len(values) < 2:
            return sorted(group, key=lambda t: (-np.inf if rows[t].score_differential is None else 0, -(rows[t].score_differential or 0), t))
        return [t for v in values for t in split([t for t in group if points[t] == v])]

    levels = sorted({r.points for r in rows.values()}, reverse=True)
    return [t for v in levels for t in split([t for t in rows if rows[t].points == v])]


def test_a_tie_of_three_is_split_and_split_again(spark):
    # Teams 1, 2 and 3 end with six points each. Among them 3 has five, 1 and 2 have two;
    # of these two, 2 won their only game, although 1 has the better differential.
    results = [(3, 1, 2, 1), (3, 2, 2, 1), (2, 1, 2, 1), (1, 4, 50, 0), (1, 4, 50, 0), (2, 4, 2, 1), (3, 5, 1, 2), (3, 5, 1, 2)]
    teams, games, _ = made_up_league(spark, 5, results)
    rows = head_to_head_ranking(teams, games).orderBy("rank").collect()
    by_id = {r.team_id: r for r in rows}
    assert {by_id[t].points for t in (1, 3)} == {6}
    assert [r.team_id for r in rows] == ranked(by_id, results)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_ties_follow_the_rule(spark, seed):
    results = random_results(seed, 12, 60)
    teams, games, _ = made_up_league(spark, 14, results)
    rows = head_to_head_ranking(teams, games).orderBy("rank").collect()
    by_id = {r.team_id: r for r in rows}
    assert [r.rank for r in rows] == list(range(1, 15))
    assert [r.team_id for r in rows] == ranked(by_id, results)


def test_teams_without_ties_keep_their_rank(spark):
    rows = standings.ranking_head_to_head(spark, os.path.join(data_root(), "sf0.01")).collect()
    points = [r.points for r in rows]
    assert all(r.rank == r.power_rank for r in rows if points.count(r.points) == 1)
    assert any(r.rank != r.power_rank for r in rows)


def network_solution(n, results):
    """Scores of teams 1..n from the dense linear system."""
    used = [(h, a, x, y) for h, a, x, y in results if None not in (h, a, x, y) and h != a and x != y and h <= n and a <= n]
    lost = np.zeros(n)
    share = np.zeros((n, n))
    for h, a, x, y in used:
        winner, loser = (h - 1, a - 1) if x > y else (a - 1, h - 1)
        lost[loser] += 1
        share[winner, loser] += 1
    share = np.where(lost > 0, share / np.maximum(lost, 1), 1 / n)
    return np.linalg.solve(np.eye(n) - 0.85 * share, np.full(n, 0.15 / n))


@pytest.mark.parametrize("results", [
    random_results(5, 12, 80), [(1, 2, 3, 1), (2, 3, 3, 1), (3, 4, 3, 1), (4, 5, 3, 1)], []])
def test_network_scores_solve_the_system(spark, results):
    teams, games, _ = made_up_league(spark, 14, results)
    found = {r.team_id: r.score for r in win_network_scores(teams, games).collect()}
    assert [found[t] for t in range(1, 15)] == pytest.approx(network_solution(14, results), rel=1e-7)
    assert sum(found.values()) == pytest.approx(1)


def test_network_scores_must_settle(spark):
    teams, games, _ = made_up_league(spark, 14, random_results(5, 12, 80))
    with pytest.raises(RuntimeError, match="settle"):
        win_network_scores(teams, games, max_steps=2)
    assert win_network_scores(teams.limit(0), games).isEmpty()


def test_schedule_strength_is_the_mean_rating_of_opponents(spark):
    results = random_results(7, 12, 70)
    teams, games, _ = made_up_league(spark, 14, results)
    rating = {r.team_id: r.rating for r in massey_ratings(teams, games).collect()}
    met = {t: [] for t in rating}
    for h, a, x, y in results:
        if None not in (h, a, x, y) and h != a and h in met and a in met:
            met[h].append(rating[a])
            met[a].append(rating[h])
    for r in strength_of_schedule(teams, games).collect():
        assert r.games == len(met[r.team_id])
        assert r.schedule_strength == (pytest.approx(np.mean(met[r.team_id]), abs=1e-7) if met[r.team_id] else None)


@pytest.mark.parametrize("block", [1000, 15])
def test_month_end_ratings_equal_ratings_of_the_games_so_far(spark, block):
    # Two leagues that never meet, so that small blocks are replayed side by side.
    results = random_results(9, 6, 30) + [(h + 6, a + 6, x, y) for h, a, x, y in random_results(10, 6, 30) if h in range(7) and a in range(7)]
    teams, _, games = made_up_league(spark, 13, results)
    games = [g for g in games if g[1].month not in (5, 6)]
    table = spark.createDataFrame(games, GAMES)
    history = {}
    for r in elo_history(teams, table, block).collect():
        assert (r.month, r.team_id) not in history
        history[r.month, r.team_id] = (r.rating, r.games)
    months = sorted({m for m, _ in history})
    assert len(history) == 13 * len(months) and dt.date(2024, 5, 1) in months
    for month in (months[0], dt.date(2024, 6, 1), months[-1]):
        past = [g for g in games if g[1].replace(day=1) <= month]
        now = {r.team_id: (r.rating, r.games) for r in elo_ratings(teams, spark.createDataFrame(past, GAMES)).collect()}
        assert all(history[month, t] == pytest.approx(now[t], rel=1e-12) for t in now)
        assert np.mean([rating for rating, _ in now.values()]) == pytest.approx(1500)
    assert elo_history(teams, table.limit(0)).isEmpty()


def test_network_scores_are_not_broadcast_in_every_step(spark, monkeypatch):
    teams, games, _ = made_up_league(spark, 14, random_results(5, 12, 80))
    checkpoint, steps = type(teams).checkpoint, []

    def recorded(table, *args, **kwargs):
        stored = checkpoint(table, *args, **kwargs)
        if "before" in table.columns:
            steps.append(table._jdf.queryExecution().executedPlan().toString())
        return stored

    monkeypatch.setattr(type(teams), "checkpoint", recorded)
    win_network_scores(teams, games)
    assert steps and not any("BroadcastHashJoin" in plan for plan in steps)
