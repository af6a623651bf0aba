"""Randomised leagues: the ranking equals a plain-Python computation of the
rules, and the plan has no nested-loop join, no Python UDF and one games scan.

The leagues are generated for the test."""

from __future__ import annotations

import datetime as dt
import random

from courtside.operators import ranking as rk
from courtside.schemas import GAMES, TEAMS


def python_ranking(teams, games):
    stats = {t[0]: [t[1], 0, 0, None] for t in teams}
    for _, _, h, a, hs, aw in games:
        sides = [(h, hs, aw)] + ([(a, aw, hs)] if a != h else [])
        for team, own, other in sides:
            if team is None or team not in stats:
                continue
            s = stats[team]
            if own is not None and other is not None:
                if own > other or (h == a and own < other):
                    s[1] += 1
                if own < other or (h == a and own > other):
                    s[2] += 1
                s[3] = (s[3] or 0) + own - other
    rows = [(tid, name, w, lo, 2 * w + lo, d) for tid, (name, w, lo, d) in stats.items()]
    rows.sort(key=lambda r: (-r[4], 0 if r[5] is None else 1, -(r[5] or 0), r[0]))
    return [(i + 1, *r[:4], r[4], r[5]) for i, r in enumerate(rows)]


def random_league(rng, n_teams, n_games):
    teams = [(i, rng.choice(["Oak", "Ash", "Yew"]), "Town", None) for i in range(1, n_teams + 1)]
    ids = [t[0] for t in teams] + [None, 999]
    def score():
        return None if rng.random() < 0.1 else rng.choice([0, 85, 99, 100, 130])

    games = []
    for g in range(1, n_games + 1):
        h = rng.choice(ids)
        a = h if rng.random() < 0.1 else rng.choice(ids)
        games.append((g, dt.date(2025, 1, 1), h, a, score(), score()))
    return teams, games


def test_random_leagues_match_python(spark):
    rng = random.Random(11)
    for _ in range(6):
        teams, games = random_league(rng, rng.randint(1, 12), rng.randint(0, 40))
        t_df = spark.createDataFrame(teams, TEAMS)
        g_df = spark.createDataFrame(games, GAMES)
        got = [tuple(r) for r in rk.power_ranking(t_df, g_df).orderBy("rank").collect()]
        assert got == python_ranking(teams, games)


def test_ranking_plan_shape(spark, sf001):
    teams = spark.read.parquet(f"{sf001}/teams.parquet")
    games = spark.read.parquet(f"{sf001}/games.parquet")
    plan = rk.with_points(rk.team_stats(teams, games))._jdf.queryExecution() \
        .executedPlan().toString()
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in plan
    assert plan.count("games.parquet") == 1


def test_numbering_per_group_with_a_hot_group(spark):
    from pyspark.sql import functions as F

    from courtside.operators.ordinal import ordinal
    rows = [(1, i) for i in range(5000)] + [(g, i) for g in range(2, 40) for i in range(7)]
    df = spark.createDataFrame(rows, "grp long, v long")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        got = ordinal(df, [F.col("v").desc()], "n", partition_by=("grp",)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    by_group = {}
    for r in got:
        by_group.setdefault(r.grp, []).append((r.n, r.v))
    for grp, pairs in by_group.items():
        pairs.sort()
        assert [n for n, _ in pairs] == list(range(1, len(pairs) + 1))
        assert [v for _, v in pairs] == sorted((v for _, v in pairs), reverse=True)
    assert len(by_group[1]) == 5000


def test_filters_reach_the_parquet_scan(spark, sf001):
    from courtside.plans import feeds, standings
    from courtside.sources.tables import read_table
    from pyspark.sql import functions as F
    since = feeds.rows_since(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(IsNull(timestamp),GreaterThanOrEqual(timestamp" in since
    games = read_table(spark, sf001, "games").where(
        F.col("game_date") <= F.lit(standings.AS_OF_DATE))
    plan = games._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(game_date,2025-06-30)" in plan
