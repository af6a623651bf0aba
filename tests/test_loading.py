from __future__ import annotations

import os

import pytest

from courtside.plans import ingest
from tests import brute
from tests.compare import assert_same, duck_over
from tests.conftest import data_root
from tests.test_pages_and_posts import _pages

FOLDERS = ["sf0.001", "odd"]


def _expected_load(spark, data_dir, endpoint, team_ids=None):
    records, _ = brute.paged_records(_pages(spark, data_dir))
    stored = {r[0]: tuple(r) for r in spark.read.parquet(
        f"{data_dir}/{endpoint}.parquet").collect()}
    if team_ids is None:
        team_ids = {r.id for r in spark.read.parquet(f"{data_dir}/teams.parquet").collect()}
    ordered = sorted((r for r in records if r[1] == endpoint),
                     key=lambda r: (r[3], r[0], r[2], r[4]))
    for rec in ordered:
        row = brute.load_rules(endpoint, rec[5], team_ids)
        if row is not None:
            stored[row[0]] = row
    return stored


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_team_pages(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    want = _expected_load(spark, data_dir, "teams")
    got = {r.id: tuple(r) for r in ingest.ingest_team_pages(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_game_pages(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    want = _expected_load(spark, data_dir, "games")
    got = {r.id: tuple(r) for r in ingest.ingest_game_pages(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_next_cursor(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    records, _ = brute.paged_records(_pages(spark, data_dir))
    want = {}
    for r in spark.read.parquet(f"{data_dir}/cursors.parquet").collect():
        want[r.endpoint] = r.last_timestamp.replace(tzinfo=None) if r.last_timestamp else None
    for fetch_id, endpoint, page, fetched_at, pos, el in records:
        t = brute.as_instant(el.get("timestamp")) if isinstance(el, dict) else None
        cur = want.get(endpoint)
        if t is not None and (cur is None or t > cur):
            cur = t
        want[endpoint] = cur
    got = {r.endpoint: r.last_timestamp for r in ingest.next_cursor(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_refresh_matches_brute_force(spark, folder):
    from tests.test_properties import python_ranking
    data_dir = os.path.join(data_root(), folder)
    teams = _expected_load(spark, data_dir, "teams")
    games = _expected_load(spark, data_dir, "games", team_ids=set(teams))
    fresh = python_ranking([(t[0], t[1]) for t in teams.values()], list(games.values()))
    snapshot = [tuple(r) for r in spark.read.parquet(
        f"{data_dir}/ranking_snapshot.parquet").collect()]
    want = sorted(fresh + [r for r in snapshot if r[0] > len(fresh)])
    got = sorted(tuple(r) for r in ingest.daily_refresh(spark, data_dir).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_refresh_is_repeatable_and_ranks_loaded_tables(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    first = sorted(tuple(r) for r in ingest.daily_refresh(spark, data_dir).collect())
    again = sorted(tuple(r) for r in ingest.daily_refresh(spark, data_dir).collect())
    assert first == again
    teams = _expected_load(spark, data_dir, "teams")
    ranks = [r[0] for r in first]
    assert ranks == sorted(set(ranks)) and ranks[:len(teams)] == list(range(1, len(teams) + 1))




@pytest.mark.parametrize("folder", FOLDERS)
def test_ranking_refresh_matches_sql(spark, folder):
    from courtside.plans.ingest import RANKING_REFRESH_SQL as sql
    data_dir = os.path.join(data_root(), folder)
    assert_same(ingest.ranking_refresh(spark, data_dir), duck_over(data_dir), sql)


@pytest.mark.parametrize("folder", FOLDERS)
def test_incremental_ingest_matches_sql(spark, folder):
    from courtside.plans.ingest import INCREMENTAL_INGEST_SQL as sql
    data_dir = os.path.join(data_root(), folder)
    assert_same(ingest.incremental_ingest(spark, data_dir), duck_over(data_dir), sql)


SQL_CASES = ["DECODE_JSON_PAGES", "CONCAT_PAGES", "INGEST_ROW_COUNT"]


@pytest.mark.parametrize("name", SQL_CASES)
@pytest.mark.parametrize("folder", FOLDERS)
def test_page_jobs_match_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    job = getattr(ingest, name.lower())
    assert_same(job(spark, data_dir), duck_over(data_dir), getattr(ingest, f"{name}_SQL"))
