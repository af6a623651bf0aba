"""Repeated syncs over stored tables, also after runs that stopped on the way."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from courtside.plans import sync as sync_jobs
from courtside.plans.quality import stored_tables
from courtside.schemas import GAMES, SCHEMAS, TEAMS
from courtside.sources.publish import land_changes
from courtside.sources.store import TableStore
from tests.compare import assert_same, duck_over
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_two_runs_load_what_changed(spark, folder, tmp_path):
    data_dir = os.path.join(data_root(), folder)
    games = sync_jobs.scheduled_sync(spark, data_dir, str(tmp_path))
    assert_same(games, duck_over(data_dir), sync_jobs.SCHEDULED_SYNC_SQL)
    store = stored_tables(spark, data_dir, "unused", str(tmp_path))
    runs = store.read("sync_runs").orderBy("run", "endpoint").collect()
    assert [(r.run, r.endpoint) for r in runs] == [(1, "games"), (1, "teams"), (2, "games"), (2, "teams")]
    aside = store.read_version("games_quarantine", 0, 1)
    assert aside.where("size(reasons) = 0").isEmpty()


def day(n: int) -> dt.datetime:
    return dt.datetime(2025, 1, n)


# Made-up feeds: seq, fetched_at, timestamp, then the record.
TEAM_FEED = [(1, day(1), None, 1, "Alder", "Rome", None), (2, day(2), None, 2, " Birch", None, "red"), (3, day(2), None, None, "Nobody", "Oslo", "red")]
GAME_FEED = [(1, day(1), None, 10, day(1).date(), 1, 2, 5, 4), (2, day(2), None, 11, day(2).date(), 1, 99, None, None), (3, day(3), None, 10, None, 1, None, 6, 4)]


class Stopped(Exception):
    pass


@pytest.fixture
def api(spark):
    feeds = {"teams": spark.createDataFrame(TEAM_FEED, SCHEMAS["team_feed"]), "games": spark.createDataFrame(GAME_FEED, SCHEMAS["game_feed"])}
    return lambda endpoint, landing, fetch_id, since: land_changes(feeds[endpoint], endpoint, landing, fetch_id, since)


def state(store: TableStore) -> dict[str, list[tuple]]:
    return {name: sorted(map(tuple, store.read(name).collect()), key=repr) for name in ("teams", "games", "cursors", "game_runs")}


def test_a_stopped_run_is_made_good(spark, api, tmp_path, monkeypatch):
    whole = TableStore(spark, f"{tmp_path}/whole", schemas=SCHEMAS)
    sync_jobs.sync(whole, api)
    expected = state(whole)
    assert expected["games"] == [(10, None, 1, None, 6, 4)] and [t[:2] for t in expected["teams"]] == [(1, "Alder"), (2, " Birch")]
    assert expected["game_runs"] == [(10, 1)]
    assert "unknown team" in whole.read("games_quarantine").first()["reasons"][0]

    write = TableStore.write
    for table in ("teams", "cursors", "games", "game_runs"):
        store = TableStore(spark, f"{tmp_path}/{table}", schemas=SCHEMAS)
        store.write("sync_runs", spark.createDataFrame([], SCHEMAS["sync_runs"]))
        for name in ("teams", "games", "cursors", "game_runs"):
            store.write(name, spark.createDataFrame([], SCHEMAS[name]))

        def stops_after(self, name, df, version=None, table=table):
            number = write(self, name, df, version)
            if name == table:
                raise Stopped
            return number

        monkeypatch.setattr(TableStore, "write", stops_after)
        with pytest.raises(Stopped):
            sync_jobs.sync(store, api)
        monkeypatch.setattr(TableStore, "write", write)
        sync_jobs.sync(store, api)
        assert state(store) == expected


def test_nothing_loads_when_a_page_is_missing_or_bad(spark, api, tmp_path):
    def losing(endpoint, landing, fetch_id, since):
        if endpoint == "teams":
            api(endpoint, landing, fetch_id, since)
        else:  # a full first page and no further one
            body = "[" + ",".join(["1"] * 100) + "]"
            spark.createDataFrame([(fetch_id, endpoint, 1, day(1), body)], SCHEMAS["feed_pages"]).write.mode("append").parquet(landing)

    store = TableStore(spark, str(tmp_path), schemas=SCHEMAS)
    with pytest.raises(RuntimeError, match="lacks a page"):
        sync_jobs.sync(store, losing)
    assert store.read("teams").isEmpty() and store.read("cursors").isEmpty()
    assert (TEAMS, GAMES) == (store.read("teams").schema, store.read("games").schema)
