"""Streaming jobs equal their batch counterparts for any split of the input,
after replays and after a stop and restart."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from courtside.operators import ranking as rk
from courtside.operators.upsert import latest_by_key, upsert
from courtside.plans import ingest
from courtside.schemas import GAME_FEED, GAMES, TEAM_FEED, TEAMS
from courtside.sources.store import TableStore
from courtside.streaming import feeds as sf
from courtside.streaming import pages as sp
from tests.conftest import data_root

DATA = os.path.join(data_root(), "odd")


def land(table_path: str, folder: str, parts: int, shuffle: bool, seed: int = 7,
         only: slice = slice(None)) -> None:
    """Split a Parquet table into ``parts`` files in ``folder``."""
    table = pq.read_table(table_path)
    idx = np.arange(table.num_rows)
    if shuffle:
        np.random.default_rng(seed).shuffle(idx)
    chunks = np.array_split(idx, parts)
    os.makedirs(folder, exist_ok=True)
    for i in range(parts)[only]:
        pq.write_table(table.take(chunks[i]), os.path.join(folder, f"part-{i:04d}.parquet"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def batch_games(spark, usable_only: bool):
    feed = spark.read.schema(GAME_FEED).parquet(f"{DATA}/game_feed.parquet")
    games = spark.read.schema(GAMES).parquet(f"{DATA}/games.parquet")
    if usable_only:
        teams = spark.read.schema(TEAMS).parquet(f"{DATA}/teams.parquet")
        feed = sf.known_teams_only(teams)(feed)
    return upsert(games, latest_by_key(feed, "id", GAMES.fieldNames(), "seq"), "id")


@pytest.mark.parametrize("parts,shuffle", [(1, False), (4, False), (5, True)])
def test_game_feed_stream_equals_batch(spark, tmp_path, parts, shuffle):
    land(f"{DATA}/game_feed.parquet", str(tmp_path / "landing"), parts, shuffle)
    store = TableStore(spark, str(tmp_path / "tables"))
    stream = sf.read_feed_stream(spark, str(tmp_path / "landing"), GAME_FEED)
    teams = spark.read.schema(TEAMS).parquet(f"{DATA}/teams.parquet")
    got = sf.stream_feed_into(store, "games", stream,
                              spark.read.schema(GAMES).parquet(f"{DATA}/games.parquet"),
                              str(tmp_path / "ckpt"),
                              usable=sf.known_teams_only(teams))
    assert rows(got) == rows(batch_games(spark, usable_only=True))


def test_team_feed_stream_restart_and_replay(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land(f"{DATA}/team_feed.parquet", landing, 6, True, only=slice(0, 3))
    store = TableStore(spark, str(tmp_path / "tables"))
    stored = spark.read.schema(TEAMS).parquet(f"{DATA}/teams.parquet")

    def run():
        stream = sf.read_feed_stream(spark, landing, TEAM_FEED)
        return sf.stream_feed_into(store, "teams", stream, stored, str(tmp_path / "ckpt"))

    run()
    first_version = store.current_version("teams")
    land(f"{DATA}/team_feed.parquet", landing, 6, True, only=slice(3, 6))
    got = run()
    assert store.current_version("teams") > first_version
    # A replay of an already committed batch writes nothing.
    batch = spark.read.schema(TEAM_FEED).parquet(f"{DATA}/team_feed.parquet")
    sf.apply_feed_batch(store, "teams", batch.limit(5), 0, sf.initial_state(stored))
    feed = spark.read.schema(TEAM_FEED).parquet(f"{DATA}/team_feed.parquet")
    want = upsert(stored, latest_by_key(feed, "id", TEAMS.fieldNames(), "seq"), "id")
    assert rows(got) == rows(want) == rows(sf.current_table(store, "teams", stored))


def test_ranking_stream_equals_batch(spark, tmp_path):
    land(f"{DATA}/game_feed.parquet", str(tmp_path / "landing"), 3, True)
    store = TableStore(spark, str(tmp_path / "tables"))
    teams = spark.read.schema(TEAMS).parquet(f"{DATA}/teams.parquet")
    stream = sf.read_feed_stream(spark, str(tmp_path / "landing"), GAME_FEED)
    got = sf.stream_ranking_into(store, stream, teams,
                                 spark.read.schema(GAMES).parquet(f"{DATA}/games.parquet"),
                                 str(tmp_path / "ckpt"))
    want = rk.power_ranking(teams, batch_games(spark, usable_only=False))
    assert rows(got) == rows(want)


@pytest.mark.parametrize("parts,shuffle", [(1, False), (7, True)])
def test_page_stream_equals_batch_load(spark, tmp_path, parts, shuffle):
    land(f"{DATA}/feed_pages.parquet", str(tmp_path / "landing"), parts, shuffle)
    store = TableStore(spark, str(tmp_path / "tables"))
    stream = sp.read_pages_stream(spark, str(tmp_path / "landing"))
    games = spark.read.schema(GAMES).parquet(f"{DATA}/games.parquet")
    teams = spark.read.schema(TEAMS).parquet(f"{DATA}/teams.parquet")
    got = sp.stream_pages_into(store, stream, games, teams, str(tmp_path / "ckpt"))
    pages = spark.read.parquet(f"{DATA}/feed_pages.parquet")
    complete = sp.complete_fetches(pages.dropDuplicates(["fetch_id", "page"]))
    batch_store = TableStore(spark, str(tmp_path / "batch"), seeds={
        "games": f"{DATA}/games.parquet", "teams": f"{DATA}/teams.parquet",
        "cursors": f"{DATA}/cursors.parquet"})
    want = ingest.load_game_pages(batch_store, pages.join(complete, "fetch_id", "left_semi"))
    assert rows(got) == rows(want)
    # Every batch ends by moving the games cursor after its games write.
    assert store.current_version("cursors") == store.current_version("games") == parts


@pytest.mark.parametrize("name", ["STREAM_TEAM_FEED", "STREAM_GAME_FEED", "STREAM_RANKING_REFRESH"])
def test_stream_jobs_match_sql(spark, name):
    from courtside.plans import feeds
    from tests.compare import assert_same, duck_over
    job = getattr(sf, name.lower())
    assert_same(job(spark, DATA), duck_over(DATA), getattr(feeds, f"{name}_SQL"))


def test_hot_teams_match_sql(spark):
    from courtside.plans import analytics
    from tests.compare import assert_same, duck_over
    assert_same(analytics.approx_hot_teams(spark, DATA), duck_over(DATA),
                analytics.APPROX_HOT_TEAMS_SQL)


@pytest.mark.parametrize("job,table", [(sf.stream_game_feed, "game_feed"),
                                       (sf.stream_ranking_refresh, "game_feed"),
                                       (sp.stream_game_pages, "feed_pages")])
def test_stopped_stream_jobs_go_on_where_they_were(spark, tmp_path, job, table):
    data = tmp_path / "data"
    data.mkdir()
    for name in ("teams", "games", "cursors"):
        shutil.copy(f"{DATA}/{name}.parquet", data / f"{name}.parquet")
    feed = pq.read_table(f"{DATA}/{table}.parquet")
    half = feed.num_rows // 2
    pq.write_table(feed.slice(half), data / f"{table}-1.parquet")
    job(spark, str(data), str(tmp_path / "kept"))
    pq.write_table(feed.slice(0, half), data / f"{table}-2.parquet")
    got = job(spark, str(data), str(tmp_path / "kept"))
    assert rows(got) == rows(job(spark, str(data)))
    assert rows(job(spark, str(data), str(tmp_path / "kept"))) == rows(got)


def test_batches_write_what_they_hold_and_copies_change_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    base = sf.initial_state(spark.range(1000).withColumn("name", F.lit("old")))
    changes = [(5, 1, "b"), (9, 1, "c"), (7, 1, "late"), (11, 2000, "new"), (12, 3, "d")]
    for version, row in enumerate(changes, 1):
        batch = spark.createDataFrame([row, row], "_seq long, id long, name string")
        sf.write_changes(store, "t", batch, version, base, "id", copy_every=2)
        assert store.read_version("t", version).count() == 1
    assert store.has_version("t_full", 2) and store.has_version("t_full", 4)
    table = sf.table_at(store, "t", 5, base, "id", copy_every=2)
    changed = {r.id: r.name for r in table.where("name != 'old'").collect()}
    assert table.count() == 1001 and changed == {1: "c", 2000: "new", 3: "d"}


@pytest.mark.parametrize("job,folder,table,feed", [
    (sf.stream_ranking_refresh, "stream-ranking-refresh", "ranking", "game_feed"),
    (sf.stream_game_feed, "stream-game-feed", "games", "game_feed"),
    (sp.stream_game_pages, "stream-game-pages", "games", "feed_pages")])
def test_small_files_share_a_batch(spark, tmp_path, job, folder, table, feed):
    data = tmp_path / "data"
    data.mkdir()
    for name in ("teams", "games", "cursors"):
        shutil.copy(f"{DATA}/{name}.parquet", data / f"{name}.parquet")
    land(f"{DATA}/{feed}.parquet", str(data / f"{feed}.parquet"), 9, True)
    got = job(spark, str(data), str(tmp_path / "kept"))
    assert TableStore(spark, f"{tmp_path}/kept/{folder}/tables").current_version(table) == 1
    assert rows(got) == rows(job(spark, DATA))


def exchanges(df) -> int:
    """Exchanges of rows by key in the plan of ``df``, as it is before it runs."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_a_merge_moves_each_side_once_and_keeps_odd_rows(spark, tmp_path):
    columns = "id long, name string"
    stored = [(1, "a"), (1, "a"), (2, None), (3, "c"), (None, "no id"), (None, "no id")]
    base = sf.initial_state(spark.createDataFrame(stored, columns)).repartition(2)
    store = TableStore(spark, str(tmp_path / "tables"))
    for version, batch in enumerate([[(5, 1, "b"), (6, 3, None)], [(4, 1, "late"), (7, 9, "new"), (8, None, "x")]], 1):
        sf.write_changes(store, "t", spark.createDataFrame(batch, f"_seq long, {columns}"), version, base, "id")
    assert exchanges(sf.table_at(store, "t", 1, base, "id")) == 2
    got = [tuple(r) for r in sf.table_at(store, "t", 2, base, "id").select("id", "name", "_seq").collect()]
    want = [(1, "b", 5), (1, "b", 5), (2, None, None), (3, None, 6), (9, "new", 7), (None, "no id", None), (None, "no id", None)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_rows_without_an_id_are_set_aside_without_moving_the_batch(spark, tmp_path):
    feed = spark.createDataFrame([(1, 7, "a"), (2, None, "b"), (2, None, "b"), (3, 8, None)], "seq long, id long, name string")
    feed = feed.withColumn("timestamp", F.lit(None).cast("timestamp"))
    written = {}

    class Store(TableStore):
        def write(self, name, df, version=None):
            written[name] = exchanges(df)
            return super().write(name, df, version)

    store = Store(spark, str(tmp_path / "tables"))
    stored = sf.initial_state(spark.createDataFrame([(7, "old")], "id long, name string"))
    sf.apply_feed_batch(store, "t", feed, 0, stored)
    assert written["t_set_aside"] == 0
    assert [r._seq for r in store.read("t_set_aside").collect()] == [2, 2]
    assert rows(store.read("t").select("id", "_seq")) == [(7, 1), (8, 3)]
