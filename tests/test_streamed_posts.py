"""Posted games that wait for their teams, for any order and split of the posts."""

from __future__ import annotations

import os

import pytest

from courtside.streaming.posts import stream_game_posts
from tests.brute import check_post
from tests.conftest import data_root
from tests.test_streaming import land

FIELDS = ("game_date", "home_team_id", "home_team_score", "away_team_id", "away_team_score")


def expected(posts):
    first, games = {}, []
    for post in sorted(posts, key=lambda p: p.request_id):
        if post.endpoint in ("teams", "games"):
            valid, values = check_post(post.endpoint, post.body)
            if valid and post.endpoint == "teams":
                first.setdefault(values["id"], post.request_id)
            elif valid:
                games.append((post.request_id, *(values[f] for f in FIELDS)))
    return [(*g, max(g[0], first[g[2]], first[g[4]]) if g[2] in first and g[4] in first else None) for g in games]


@pytest.mark.parametrize("folder, shuffle", [("sf0.001", False), ("odd", True)])
def test_any_arrival_order_gives_the_same_games(spark, folder, shuffle, tmp_path):
    table = os.path.join(data_root(), folder, "submissions.parquet")
    landing, tables = f"{tmp_path}/landing", f"{tmp_path}/tables"
    want = expected(spark.read.parquet(table).collect())
    # The first run sees one file of three and stops; the next goes on from there.
    land(table, f"{landing}/submissions.parquet", 3, shuffle, only=slice(2, 3))
    early = stream_game_posts(spark, landing, tables).count()
    land(table, f"{landing}/submissions.parquet", 3, shuffle)
    found = stream_game_posts(spark, landing, tables)
    assert early < len(want) and sorted(map(tuple, found.collect())) == want
    completed = spark.read.parquet(f"{tables}/stream-game-posts/games")
    assert sorted(r.request_id for r in completed.collect()) == [w[0] for w in want if w[-1] is not None]
