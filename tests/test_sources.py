"""Remote page reads in waves, JSON export, and the versioned table store."""

from __future__ import annotations

import json
import os
from courtside.schemas import GAMES, TEAMS
from courtside.sources.export import write_json_records
from courtside.sources.publish import json_pages
from courtside.sources.store import TableStore
from tests.conftest import data_root

DATA = os.path.join(data_root(), "odd")


def test_json_export_keeps_nulls(spark, tmp_path):
    teams = spark.read.schema(TEAMS).parquet(f"{DATA}/teams.parquet")
    write_json_records(teams, str(tmp_path / "out"))
    lines = [json.loads(line) for f in sorted((tmp_path / "out").glob("part-*"))
             for line in f.read_text(encoding="utf-8").splitlines()]
    assert len(lines) == teams.count()
    assert all(set(x) == {"id", "name", "city", "primary_color"} for x in lines)


def test_store_versions_and_replays(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    df = spark.range(3)
    assert store.write("t", df) == 0
    assert store.write("t", spark.range(5)) == 1
    assert store.read("t").count() == 5
    assert store.write("t", spark.range(9), version=1) == 1
    assert store.read("t").count() == 5
    assert store.read_version("t", 0).count() == 3


def test_refresh_creates_missing_ranking_table(spark, tmp_path):
    from courtside.plans.ingest import refresh_ranking
    store = TableStore(spark, str(tmp_path / "store"),
                       seeds={"teams": f"{DATA}/teams.parquet", "games": f"{DATA}/games.parquet"},
                       schemas={"teams": TEAMS, "games": GAMES})
    ranking = refresh_ranking(store)
    assert ranking.count() == spark.read.parquet(f"{DATA}/teams.parquet").count()
    assert store.current_version("ranking_snapshot") == 1


def fetch_changes(options, endpoint, page, per_page, since):
    """A small made-up API: records changed at or after ``since``, from a file."""
    with open(os.path.join(options["root"], f"{endpoint}.json"), encoding="utf-8") as file:
        records = [r for r in json.load(file) if since is None or r["timestamp"] >= since]
    return json.dumps(records[(page - 1) * per_page: page * per_page])
