"""Warehouse constraint checks and reference checks on stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.schemas import TableSpec

def constraint_violations(df: DataFrame, spec: TableSpec, table_name: str | None = None
                          ) -> DataFrame:
    """One row per violation: not-null, text too long, or a repeated key.

    Lengths count Unicode code points of the stored text. A repeated key
    gives one row per key value.
    """
    name = table_name or spec.name
    key = F.col(spec.key).cast("long")
    checks = [
        (f"{c}", F.col(c).isNull(), "not_null") for c in spec.not_null
    ] + [
        (c, F.char_length(c) > limit, "too_long") for c, limit in spec.max_length.items()
    ]
    parts = []
    if checks:
        flagged = df.select(key.alias("key_value"), F.inline(F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                     F.coalesce(cond, F.lit(False)).alias("bad"))
            for col, cond, rule in checks])))
        parts.append(flagged.where("bad").select(
            F.lit(name).alias("table_name"), "key_value", "column_name", "rule"))
    repeated = (df.groupBy(key.alias("key_value")).count().where(F.col("count") > 1)
                .select(F.lit(name).alias("table_name"), "key_value",
                        F.lit(spec.key).alias("column_name"), F.lit("duplicate_key").alias("rule")))
    parts.append(repeated)
    return reduce(DataFrame.unionByName, parts)


def team_references(games: DataFrame) -> DataFrame:
    """Non-null team references of games: key_value, column_name, team_id."""
    refs = games.select(F.col("id").alias("key_value"), F.inline(F.array(
        F.struct(F.lit("home_team_id").alias("column_name"),
                 F.col("home_team_id").alias("team_id")),
        F.struct(F.lit("away_team_id").alias("column_name"),
                 F.col("away_team_id").alias("team_id")))))
    return refs.where(F.col("team_id").isNotNull())


def orphans(refs: DataFrame, teams: DataFrame, table_name: str) -> DataFrame:
    """References whose team id has no equal teams.id; NULLs never count."""
    known = teams.select(F.col("id").alias("team_id"))
    return (refs.where(F.col("team_id").isNotNull())
            .join(known, "team_id", "left_anti")
            .select(F.lit(table_name).alias("table_name"), "key_value", "column_name",
                    "team_id"))
