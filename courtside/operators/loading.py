"""Load fetched records into keyed tables: check, pick the latest, upsert.

Fetched records are checked against the load rules; accepted records are
reduced to the latest per id (ordered by page landing time, fetch, page and
position) and upserted. Rejected records keep their reasons for quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.records import (
    GAME_KEY, GAME_LOAD, TEAM_LOAD, check_records, non_null_array,
)
from courtside.operators.upsert import identify, latest_by_key, upsert
from courtside.schemas import GAMES, TEAMS

RECORD_ORDER = ("fetched_at", "fetch_id", "page", "position")
REJECT_COLUMNS = ["fetch_id", "page", "position", "record", "reasons"]


def _check(records: DataFrame, rules) -> DataFrame:
    """Check records against ``rules``, reusing their parsed form when present
    and reading each record's change time from the same parse."""
    variant = "_element" if "_element" in records.columns else None
    return check_records(records, "record", rules, keep=(*RECORD_ORDER, "record"),
                         variant_col=variant, time_field="timestamp")


def check_team_records(records: DataFrame, rules=TEAM_LOAD) -> DataFrame:
    """Team records with typed fields, reasons and valid."""
    return _check(records, rules)


def check_game_records(records: DataFrame, teams: DataFrame, rules=GAME_LOAD) -> DataFrame:
    """Game records with typed fields, reasons and valid; non-null team ids
    must name stored teams."""
    checked = _check(records, rules)
    ids = teams.select("id").distinct()

    def flag(col: str) -> DataFrame:
        return ids.select(F.col("id").alias(col), F.lit(True).alias(f"_{col}_known"))

    joined = (checked.join(flag("home_team_id"), "home_team_id", "left")
              .join(flag("away_team_id"), "away_team_id", "left"))
    unknown = [
        F.when(F.col(c).isNotNull() & F.col(f"_{c}_known").isNull(), F.lit(f"{c}: unknown team"))
        for c in ("home_team_id", "away_team_id")]
    reasons = F.concat(F.col("reasons"), non_null_array(unknown))
    return (joined.withColumn("reasons", reasons)
            .withColumn("valid", F.size("reasons") == 0)
            .drop("_home_team_id_known", "_away_team_id_known"))


def latest_accepted(checked: DataFrame, columns: list[str]) -> DataFrame:
    """Per id, the last accepted record in fetch order."""
    order = F.struct(*RECORD_ORDER)
    return latest_by_key(checked.where("valid"), "id", columns, order)


def load_teams(records: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(teams after the load, rejected records)."""
    checked = check_team_records(records)
    return upsert_checked(checked, stored, TEAMS.fieldNames()), rejected(checked)


def load_games(records: DataFrame, stored: DataFrame, teams: DataFrame
               ) -> tuple[DataFrame, DataFrame]:
    """(games after the load, rejected records)."""
    checked = check_game_records(records, teams)
    return upsert_checked(checked, stored, GAMES.fieldNames()), rejected(checked)


def upsert_checked(checked: DataFrame, stored: DataFrame, columns: list[str]) -> DataFrame:
    """Stored rows with the latest accepted record per id applied."""
    return upsert(stored, latest_accepted(checked, columns), "id")


def upsert_matched(checked: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored games with the latest accepted record per date and teams applied, added
    games with new ids."""
    latest = latest_by_key(checked.where("valid"), GAME_KEY,
                           [c for c in GAMES.fieldNames() if c != "id"], F.struct(*RECORD_ORDER))
    return upsert(stored, identify(latest, stored, GAME_KEY), "id")


def rejected(checked: DataFrame) -> DataFrame:
    return checked.where(~F.col("valid")).select(*REJECT_COLUMNS)
