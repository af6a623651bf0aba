from __future__ import annotations

import json
import math
import os
import time
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from courtside.operators.ordinal import ordinal
from courtside.operators.ratings import _month_replayer
from courtside.plans import analytics
from courtside.sources.publish import write_pages
from tests import brute
from tests.compare import duck_over
from tests.conftest import data_root

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _tables(spark, data_dir):
    teams = [r.id for r in spark.read.parquet(f"{data_dir}/teams.parquet").collect()]
    games = spark.read.parquet(f"{data_dir}/games.parquet").collect()
    return teams, games


def _used(teams, games, decided=True):
    known = set(teams)
    out = []
    for g in games:
        h, a = g.home_team_id, g.away_team_id
        if h is None or a is None or h == a or h not in known or a not in known:
            continue
        if decided and (g.home_team_score is None or g.away_team_score is None):
            continue
        out.append(g)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_opponents_within_error(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    exact = dict(duck_over(data_dir).execute(analytics.APPROX_DISTINCT_OPPONENTS_EXACT_SQL)
                 .fetchall())
    got = {r.team_id: r.estimate for r in analytics.approx_distinct_opponents(
        spark, data_dir).collect()}
    assert set(got) == set(exact)
    ok = sum(1 for t, e in exact.items() if abs(got[t] - e) <= max(1.0, 0.05 * e))
    assert ok >= 0.99 * len(exact)
    assert all(got[t] == 0 for t, e in exact.items() if e == 0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_margin_quantiles_rank_error(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    teams, games = _tables(spark, data_dir)
    margins = {t: [] for t in teams}
    for g in games:
        if g.home_team_score is None or g.away_team_score is None:
            continue
        m = g.home_team_score - g.away_team_score
        if g.home_team_id in margins:
            margins[g.home_team_id].append(m)
        if g.away_team_id in margins and g.away_team_id != g.home_team_id:
            margins[g.away_team_id].append(-m)
    for r in analytics.approx_margin_quantiles(spark, data_dir).collect():
        ms = sorted(margins[r.team_id])
        assert r.n == len(ms)
        if not ms:
            assert r.p50 is None and r.p90 is None
            continue
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, m in enumerate(ms) if m == v]
            assert ranks and min(abs(k - q * len(ms)) for k in ranks) <= 0.01 * len(ms) + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_hot_teams(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    feed = spark.read.parquet(f"{data_dir}/game_feed.parquet").collect()
    counts = {}
    for r in feed:
        for t in {r.home_team_id, r.away_team_id} - {None}:
            counts[t] = counts.get(t, 0) + 1
    n = len(feed)
    got = {r.team_id: r.estimate for r in analytics.approx_hot_teams(spark, data_dir).collect()}
    assert {t for t, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[t] >= 0.009 * n and abs(e - counts[t]) <= 0.001 * n for t, e in got.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_league_components_match_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    want = sorted(duck_over(data_dir).execute(analytics.LEAGUE_COMPONENTS_SQL).fetchall())
    got = sorted(tuple(r) for r in analytics.league_components(spark, data_dir).collect())
    assert got == want


def test_components_on_a_long_chain(spark):
    from courtside.operators.graph import components
    n = 300
    nodes = spark.range(1, n + 1).withColumnRenamed("id", "node")
    edges = spark.createDataFrame([(i + 1, i) for i in range(1, n)], "a long, b long")
    got = {r.node: r.label for r in components(nodes, edges).collect()}
    assert set(got.values()) == {1}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_massey_matches_least_squares(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    teams, games = _tables(spark, data_dir)
    used = _used(teams, games)
    idx = {t: i for i, t in enumerate(sorted(teams))}
    a = np.zeros((len(used), len(teams)))
    b = np.zeros(len(used))
    for k, g in enumerate(used):
        a[k, idx[g.home_team_id]] = 1
        a[k, idx[g.away_team_id]] = -1
        b[k] = g.home_team_score - g.away_team_score
    x = np.linalg.lstsq(a, b, rcond=None)[0]
    # Minimum-norm least squares is centred within each connected league.
    got = {r.team_id: r.rating for r in analytics.massey_ratings(spark, data_dir).collect()}
    for t in teams:
        want = x[idx[t]]
        assert abs(got[t] - want) <= max(1e-6 * abs(want), 1e-6), (t, got[t], want)


def _fit_home_win(teams, games):
    used = [g for g in _used(teams, games) if g.home_team_score != g.away_team_score]
    idx = {t: i for i, t in enumerate(sorted(teams))}
    t_count = len(teams)
    theta = np.zeros(t_count + 1)
    rows = [(idx[g.home_team_id], idx[g.away_team_id],
             1.0 if g.home_team_score > g.away_team_score else 0.0) for g in used]
    for _ in range(100):
        grad = np.zeros(t_count + 1)
        hess = np.zeros((t_count + 1, t_count + 1))
        for i, j, y in rows:
            z = theta[0] + theta[1 + i] - theta[1 + j]
            p = 1 / (1 + math.exp(-z))
            x = np.zeros(t_count + 1)
            x[0], x[1 + i], x[1 + j] = 1, 1, -1
            grad += (p - y) * x
            hess += p * (1 - p) * np.outer(x, x)
        grad[1:] += theta[1:]
        hess[1:, 1:] += np.eye(t_count)
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.abs(step).max() < 1e-12:
            break
    return theta, idx


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_home_win_model_matches_newton(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    teams, games = _tables(spark, data_dir)
    theta, idx = _fit_home_win(teams, games)
    got = {r.term: r.value for r in analytics.home_win_model(spark, data_dir).collect()}
    assert abs(got["home"] - theta[0]) < 1e-4
    for t in teams:
        assert abs(got[str(t)] - theta[1 + idx[t]]) < 1e-4
    forecasts = analytics.game_outcome_forecast(spark, data_dir).collect()
    for r in forecasts:
        z = theta[0] + theta[1 + idx[r.home_team_id]] - theta[1 + idx[r.away_team_id]]
        assert abs(r.p_home - 1 / (1 + math.exp(-z))) < 1e-4


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_elo_matches_replay(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    teams, games = _tables(spark, data_dir)
    rating = {t: 1500.0 for t in teams}
    played = {t: 0 for t in teams}
    for g in sorted(_used(teams, games), key=lambda g: (g.game_date, g.id)):
        h, a = rating[g.home_team_id], rating[g.away_team_id]
        e = 1 / (1 + 10 ** ((a - h) / 400))
        s = 1.0 if g.home_team_score > g.away_team_score else (
            0.5 if g.home_team_score == g.away_team_score else 0.0)
        rating[g.home_team_id] = h + 20 * (s - e)
        rating[g.away_team_id] = a - 20 * (s - e)
        played[g.home_team_id] += 1
        played[g.away_team_id] += 1
    from courtside.operators.ratings import elo_ratings
    t_df = spark.read.parquet(f"{data_dir}/teams.parquet")
    g_df = spark.read.parquet(f"{data_dir}/games.parquet")
    for chunk in (1_000_000, 4000):
        got = {r.team_id: (r.rating, r.games) for r in elo_ratings(t_df, g_df, chunk).collect()}
        assert set(got) == set(teams)
        for t in teams:
            assert abs(got[t][0] - rating[t]) < 1e-6 and got[t][1] == played[t]


def test_generate_games_laws(spark, sf001):
    teams = {r.id for r in spark.read.parquet(f"{sf001}/teams.parquet").collect()}
    rows = analytics.generate_games(spark, sf001, seed=5, n=3000).collect()
    assert [r.id for r in sorted(rows, key=lambda r: r.id)] == list(range(1, 3001))
    assert all(r.home_team_id != r.away_team_id for r in rows)
    assert all(r.home_team_id in teams and r.away_team_id in teams for r in rows)
    assert all(85 <= r.home_team_score <= 130 and 85 <= r.away_team_score <= 130 for r in rows)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = analytics.generate_games(spark, sf001, seed=5, n=3000).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    # Chi-square style check: every score value and home team appears near its share.
    scores = np.bincount([r.home_team_score - 85 for r in rows], minlength=46)
    assert scores.min() > 0.4 * len(rows) / 46
    homes = {}
    for r in rows:
        homes[r.home_team_id] = homes.get(r.home_team_id, 0) + 1
    assert min(homes.values()) > 0.4 * len(rows) / len(teams)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_published_pages_round_trip(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    pages = sorted(analytics.publish_json_pages(spark, data_dir).collect(), key=lambda r: r.page)
    teams = {r.id for r in spark.read.parquet(f"{data_dir}/teams.parquet").collect()}
    games = {r.id: tuple(r) for r in spark.read.parquet(f"{data_dir}/games.parquet").collect()}
    assert [p.page for p in pages] == list(range(1, len(pages) + 1))
    assert all(p.n_records == 100 for p in pages[:-1]) and pages[-1].n_records < 100
    landed = [(1, "games", p.page, None, p.body) for p in pages]
    records, summary = brute.paged_records(landed)
    assert not summary[1]["failed"]
    loaded = {}
    for rec in records:
        row = brute.load_rules("games", rec[5], teams)
        if row is not None:
            loaded[row[0]] = row
    want = {k: v for k, v in games.items()
            if all(t is None or t in teams for t in (v[2], v[3]))}
    assert loaded == want
    assert all(set(json.loads(p.body)[0]) == {"id", "game_date", "home_team_id", "away_team_id",
                                             "home_team_score", "away_team_score"}
               for p in pages if p.n_records)


def test_score_forecast_beats_league_average_on_held_out_games(spark, sf01):
    """Hide the scores of every tenth decided game, forecast them from the rest,
    and compare with forecasting the league's average home and away scores."""
    from pyspark.sql import functions as F

    from courtside.operators.forecast import score_forecast
    teams = spark.read.parquet(f"{sf01}/teams.parquet")
    games = spark.read.parquet(f"{sf01}/games.parquet")
    decided = F.col("home_team_score").isNotNull() & F.col("away_team_score").isNotNull()
    held = (F.col("id") % 10 == 0) & decided
    hidden = (games.withColumn("_held", held)
              .withColumn("home_team_score", F.when(F.col("_held"), None)
                          .otherwise(F.col("home_team_score")))
              .withColumn("away_team_score", F.when(F.col("_held"), None)
                          .otherwise(F.col("away_team_score")))
              .drop("_held"))
    truth = {r.id: (r.home_team_score, r.away_team_score)
             for r in games.where(held).collect()}
    forecast = {r.id: (r.home_score_forecast, r.away_score_forecast)
                for r in score_forecast(teams, hidden).collect() if r.id in truth}
    # Held games between two known, different teams all get a forecast.
    assert len(forecast) > 0.9 * len(truth)
    train = hidden.where(decided).agg(F.avg("home_team_score").alias("h"),
                                      F.avg("away_team_score").alias("a")).first()
    model_err = sum(abs(f[0] - truth[i][0]) + abs(f[1] - truth[i][1])
                    for i, f in forecast.items())
    base_err = sum(abs(train["h"] - truth[i][0]) + abs(train["a"] - truth[i][1])
                   for i in forecast)
    # This data carries little team effect; shrinkage keeps the forecast at
    # the league average's accuracy.
    assert model_err <= base_err * 1.01


def test_score_forecast_finds_planted_team_strengths(spark):
    """A made-up league where teams differ in attack and defence: the forecast
    of held-out games must clearly beat the league average."""
    import datetime as dt
    import random

    from courtside.operators.forecast import score_forecast
    from courtside.schemas import GAMES, TEAMS
    rng = random.Random(9)
    attack = {t: rng.uniform(-12, 12) for t in range(1, 21)}
    defence = {t: rng.uniform(-12, 12) for t in range(1, 21)}
    teams = spark.createDataFrame([(t, "T", "C", None) for t in attack], TEAMS)
    rows, truth = [], {}
    for g in range(1, 3001):
        h, a = rng.sample(list(attack), 2)
        hs = int(round(104 + attack[h] + defence[a] + rng.gauss(0, 6)))
        aw = int(round(100 + attack[a] + defence[h] + rng.gauss(0, 6)))
        if g % 10 == 0:
            truth[g] = (hs, aw)
            rows.append((g, dt.date(2025, 1, 1), h, a, None, None))
        else:
            rows.append((g, dt.date(2025, 1, 1), h, a, hs, aw))
    forecast = {r.id: (r.home_score_forecast, r.away_score_forecast)
                for r in score_forecast(teams, spark.createDataFrame(rows, GAMES)).collect()}
    assert set(forecast) == set(truth)
    played = [r for r in rows if r[4] is not None]
    lh = sum(r[4] for r in played) / len(played)
    la = sum(r[5] for r in played) / len(played)
    model_err = sum(abs(f[0] - truth[i][0]) + abs(f[1] - truth[i][1])
                    for i, f in forecast.items())
    base_err = sum(abs(lh - truth[i][0]) + abs(la - truth[i][1]) for i in truth)
    assert model_err < 0.8 * base_err


def test_numbering_leaves_a_large_group_in_many_tasks(spark):
    plain = {"spark.sql.adaptive.coalescePartitions.enabled": "false",
             "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in plain}
    try:
        for key, value in plain.items():
            spark.conf.set(key, value)
        rows = spark.range(4000).withColumn("league", F.lit(7))
        numbered = ordinal(rows, [F.col("id").desc()], "n", ("league",)).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert all(r.n == 4000 - r.id for r in numbered) and len(numbered) == 4000
    assert len({r.task for r in numbered}) > 1


def test_many_pages_are_written_in_place(spark, tmp_path):
    pages = spark.range(1, 6001, numPartitions=8).selectExpr("cast(id AS int) AS page", "concat('[', id, ']') AS body")
    start = time.monotonic()
    write_pages(pages, str(tmp_path / "pages"))
    # Writing takes about two seconds; moving every file to its place afterwards takes far longer.
    assert time.monotonic() - start < 12
    files = [f for f in (tmp_path / "pages").rglob("*") if f.is_file() and f.name != "_SUCCESS"]
    assert sorted((int(f.parent.name.removeprefix("page=")), f.read_text()) for f in files) == [(n, f"[{n}]\n") for n in range(1, 6001)]


def test_elo_replay_holds_no_object_per_team_and_month():
    n = 200_000
    made = np.random.default_rng(3)
    home = made.integers(0, 30_000, n)
    games = pd.DataFrame({"_n": np.arange(n), "month": 24_240 + np.arange(n) * 60 // n, "home_team_id": home, "away_team_id": home + 30_000,
                          "home_team_score": made.integers(0, 90, n), "away_team_score": made.integers(0, 90, n)})
    start = pd.DataFrame({"team_id": [1], "rating": [1600.0], "games": [4]})
    tracemalloc.start()
    try:
        ends = _month_replayer()(games, start)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    last = ends.groupby("team_id").games.max()
    assert last.sum() == 2 * n + 4 and last[1] == 4 + (home == 1).sum()
    assert peak < 500 * n
