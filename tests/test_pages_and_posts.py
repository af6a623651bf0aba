from __future__ import annotations

import json
import os

import pytest

from courtside.plans import ingest
from tests import brute
from tests.conftest import data_root

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _pages(spark, data_dir):
    return [tuple(r) for r in spark.read.parquet(f"{data_dir}/feed_pages.parquet").select(
        "fetch_id", "endpoint", "page", "fetched_at", "body").collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_read_paged_json_matches_brute_force(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    want, _ = brute.paged_records(_pages(spark, data_dir))
    got = ingest.read_paged_json(spark, data_dir).collect()
    got_rows = sorted((r.fetch_id, r.endpoint, r.page, r.fetched_at, r.position,
                       json.dumps(json.loads(r.record), sort_keys=True)) for r in got)
    want_rows = sorted((f, e, p, t, i, json.dumps(el, sort_keys=True))
                       for f, e, p, t, i, el in want)
    assert got_rows == want_rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_concat_pages_matches_brute_force(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    _, want = brute.paged_records(_pages(spark, data_dir))
    got = {r.fetch_id: dict(endpoint=r.endpoint, pages_landed=r.pages_landed,
                            end_page=r.end_page, pages_dropped=r.pages_dropped,
                            failed=r.failed, records=r.records)
           for r in ingest.concat_pages(spark, data_dir).collect()}
    assert got == want


def _brute_outcomes(spark, data_dir):
    subs = sorted(spark.read.parquet(f"{data_dir}/submissions.parquet").collect(),
                  key=lambda r: r.request_id)
    known = {r.id for r in spark.read.parquet(f"{data_dir}/teams.parquet").collect()}
    teams, games = {}, {}
    for r in subs:
        valid, values = brute.check_post(r.endpoint, r.body)
        if r.endpoint == "teams":
            if not valid:
                teams[r.request_id] = (False, "invalid", values)
            elif values["id"] in known:
                teams[r.request_id] = (False, "duplicate_id", values)
            else:
                known.add(values["id"])
                teams[r.request_id] = (True, None, values)
        else:
            if not valid:
                games[r.request_id] = (False, "invalid", values)
            elif values["home_team_id"] in known and values["away_team_id"] in known:
                games[r.request_id] = (True, None, values)
            else:
                games[r.request_id] = (False, "unknown_team", values)
    return teams, games
