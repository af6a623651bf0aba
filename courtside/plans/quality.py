"""Quality jobs: declared constraints, orphan references, duplicate teams and table creation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import duplicate_teams, quality
from courtside.operators.ranking import RANKING_COLUMNS, power_ranking
from courtside.schemas import GAMES_SPEC, RANKING_SPEC, SCHEMAS, TEAMS_SPEC
from courtside.session import scratch_path
from courtside.sources.store import TableStore
from courtside.sources.tables import read_table, table_path

STORED_TABLES = ("teams", "games", "ranking_snapshot")


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows breaking not-null, text-length or key-uniqueness rules."""
    return reduce(DataFrame.unionByName, [
        quality.constraint_violations(read_table(spark, data_dir, "teams"), TEAMS_SPEC),
        quality.constraint_violations(read_table(spark, data_dir, "games"), GAMES_SPEC),
        quality.constraint_violations(read_table(spark, data_dir, "ranking_snapshot"),
                                      RANKING_SPEC, "ranking_snapshot"),
    ])


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored references to teams that do not exist."""
    teams = read_table(spark, data_dir, "teams")
    games_refs = quality.team_references(read_table(spark, data_dir, "games"))
    ranking_refs = read_table(spark, data_dir, "ranking_snapshot").select(
        F.col("rank").alias("key_value"), F.lit("team_id").alias("column_name"), "team_id")
    return quality.orphans(games_refs, teams, "games").unionByName(
        quality.orphans(ranking_refs, teams, "ranking_snapshot"))


def ensure_tables(store: TableStore, names: tuple[str, ...] = STORED_TABLES) -> DataFrame:
    """Create each missing table empty with its declared schema; report all.

    Existing tables are never touched. Returns table_name, existed, rows
    (lazily: the creation itself happens now).
    """
    spark = store.spark
    parts = []
    for name in names:
        existed = store.exists(name)
        if not existed:
            store.write(name, spark.createDataFrame([], SCHEMAS[name]))
        parts.append(store.read(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(existed).alias("existed"), "rows"))
    return reduce(DataFrame.unionByName, parts)


def stored_tables(spark: SparkSession, data_dir: str, purpose: str,
                  tables_dir: str | None = None) -> TableStore:
    """The table store in ``tables_dir``, or a fresh one for this run alone; tables
    that it does not hold yet are read from ``data_dir``."""
    seeds = {name: table_path(data_dir, name) for name in SCHEMAS}
    return TableStore(spark, tables_dir or scratch_path(spark, purpose), seeds=seeds,
                      schemas=SCHEMAS)


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make sure teams, games and the stored ranking exist."""
    return ensure_tables(stored_tables(spark, data_dir, "ensure-table"))


def merge_duplicate_teams(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Merge teams stored under several ids, give each all its games, and rank the teams that remain.

    Writes ``replaced_ids``, ``games`` and ``teams``, in this order: as long as the
    teams are not merged, a run that stopped is made good by the next one. ``ids`` lists
    every id of a team, those that earlier runs replaced included.
    """
    store = stored_tables(spark, data_dir, "merge-duplicate-teams", tables_dir)
    merged = duplicate_teams.merged_teams(store.read("teams"))
    earlier = store.read("replaced_ids") if store.exists("replaced_ids") else None
    store.write("replaced_ids", duplicate_teams.replaced_ids(merged, earlier))
    store.write("games", duplicate_teams.with_surviving_ids(store.read("games"), store.read("replaced_ids")))
    store.write("teams", merged.drop("ids"))
    others = store.read("replaced_ids").groupBy("team_id").agg(F.collect_list("id").alias("_others"))
    ids = F.sort_array(F.concat(F.array("team_id"), F.coalesce("_others", F.array().cast("array<bigint>"))))
    ranked = power_ranking(store.read("teams"), store.read("games")).join(others, "team_id", "left")
    first, team, *rest = RANKING_COLUMNS
    return ranked.select(first, team, ids.alias("ids"), *rest)


CHECK_CONSTRAINTS_SQL = """
SELECT 'teams' AS table_name, id AS key_value, 'name' AS column_name, 'not_null' AS rule
FROM teams WHERE name IS NULL
UNION ALL SELECT 'teams', id, 'city', 'not_null' FROM teams WHERE city IS NULL
UNION ALL SELECT 'teams', id, 'name', 'too_long' FROM teams WHERE length(name) > 100
UNION ALL SELECT 'teams', id, 'city', 'too_long' FROM teams WHERE length(city) > 100
UNION ALL SELECT 'teams', id, 'primary_color', 'too_long' FROM teams
          WHERE length(primary_color) > 50
UNION ALL SELECT 'teams', id, 'id', 'duplicate_key' FROM teams GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'games', id, 'game_date', 'not_null' FROM games WHERE game_date IS NULL
UNION ALL SELECT 'games', id, 'id', 'duplicate_key' FROM games GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'ranking_snapshot', rank, 'rank', 'duplicate_key' FROM ranking_snapshot
          GROUP BY rank HAVING count(*) > 1"""

FIND_ORPHANS_SQL = """
SELECT 'games' AS table_name, id AS key_value, 'home_team_id' AS column_name,
       home_team_id AS team_id
FROM games WHERE home_team_id IS NOT NULL AND home_team_id NOT IN (SELECT id FROM teams)
UNION ALL
SELECT 'games', id, 'away_team_id', away_team_id
FROM games WHERE away_team_id IS NOT NULL AND away_team_id NOT IN (SELECT id FROM teams)
UNION ALL
SELECT 'ranking_snapshot', rank, 'team_id', team_id
FROM ranking_snapshot WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT id FROM teams)"""

ENSURE_TABLE_SQL = """
SELECT 'teams' AS table_name, true AS existed, count(*) AS rows FROM teams
UNION ALL SELECT 'games', true, count(*) FROM games
UNION ALL SELECT 'ranking_snapshot', true, count(*) FROM ranking_snapshot"""
