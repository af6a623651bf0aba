"""Games whose records carry no id are matched by date and teams."""

from __future__ import annotations

import os

import pytest

from courtside.operators.quality import constraint_violations
from courtside.plans import ingest
from courtside.plans.quality import stored_tables
from courtside.schemas import GAMES_SPEC
from tests import brute
from tests.conftest import data_root
from tests.test_pages_and_posts import _pages


def expected_games(spark, data_dir):
    """(id, other columns) per game after the load; None as id of added games."""
    records, _ = brute.paged_records(_pages(spark, data_dir))
    teams = {r.id for r in spark.read.parquet(f"{data_dir}/teams.parquet").collect()}
    games = {r[0]: tuple(r)[1:] for r in spark.read.parquet(f"{data_dir}/games.parquet").collect()}
    ids = {}
    for k, row in sorted(games.items(), reverse=True):
        ids[row[:3]] = k
    added = {}
    for record in sorted((r for r in records if r[1] == "games"), key=lambda r: (r[3], r[0], r[2], r[4])):
        element = {**record[5], "id": 1} if isinstance(record[5], dict) else None
        row = brute.load_rules("games", element, teams)
        if row is not None and None not in row[1:4]:
            key, known = row[1:4], ids.get(row[1:4])
            if known is None:
                added[key] = row[1:]
            else:
                games[known] = row[1:]
    return [*games.items(), *((None, row) for row in added.values())]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_games_are_matched_by_date_and_teams(spark, folder, tmp_path):
    data_dir = os.path.join(data_root(), folder)
    first = ingest.ingest_games_without_id(spark, data_dir, str(tmp_path))
    assert sorted(((r[0], tuple(r)[1:]) for r in first.collect()), key=repr) == sorted(expected_games(spark, data_dir), key=repr)

    store = stored_tables(spark, data_dir, "unused", str(tmp_path))
    games = sorted(map(tuple, store.read("games").collect()))
    assert constraint_violations(store.read("games"), GAMES_SPEC).where("rule = 'duplicate_key'").count() == 0
    assert store.read("games_quarantine").where("size(reasons) = 0").count() == 0
    again = ingest.ingest_games_without_id(spark, data_dir, str(tmp_path))
    assert sorted(map(tuple, again.collect())) == games
