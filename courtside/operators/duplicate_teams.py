"""Merges teams that are stored under several ids.

Rows are one team when name and city are the same text to a reader: letter case, the
way accents are encoded and white space make no difference. The smallest id survives.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def same_text(text: str | None) -> str | None:
    """``text`` in a form that is equal for texts that read the same; NULL if blank.

    Case is folded over decomposed characters, as Unicode defines caseless matching.
    """
    if text is None:
        return None
    folded = unicodedata.normalize("NFD", text).casefold()
    return " ".join(unicodedata.normalize("NFD", folded).split()) or None


@F.pandas_udf(StringType())
def _same_text(texts: pd.Series) -> pd.Series:
    return texts.map(same_text, na_action="ignore")


def merged_teams(teams: DataFrame) -> DataFrame:
    """The surviving row of each team, with ``ids``: all ids it is stored under, ascending.

    A row whose name or city is NULL or blank stays a team of its own.
    """
    named = teams.withColumn("_name", _same_text("name")).withColumn("_city", _same_text("city"))
    alone = F.when(F.col("_name").isNull() | F.col("_city").isNull(), F.col("id"))
    groups = named.withColumn("_alone", alone).groupBy("_name", "_city", "_alone").agg(
        F.min_by(F.struct(*teams.columns), "id").alias("_team"), F.sort_array(F.collect_set("id")).alias("ids"))
    return groups.select("_team.*", "ids")


def replaced_ids(merged: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """``id`` of each row that was merged away and ``team_id``, the one that replaces it.

    ``earlier`` holds replacements of past merges. They stay, and follow if the team
    they lead to has been merged since; an id that is stored again counts as it is now.
    """
    members = merged.select(F.explode("ids").alias("id"), F.col("id").alias("team_id"))
    today = members.where(F.col("id") != F.col("team_id"))
    if earlier is None:
        return today
    moved = today.select(F.col("id").alias("team_id"), F.col("team_id").alias("_now"))
    kept = (earlier.join(members.select("id"), "id", "left_anti").join(moved, "team_id", "left")
            .select("id", F.coalesce("_now", "team_id").alias("team_id")))
    return today.unionByName(kept)


def with_surviving_ids(games: DataFrame, replaced: DataFrame) -> DataFrame:
    """``games`` with every replaced team id exchanged; ids of no stored team stay."""
    found = games
    for side in ("home_team_id", "away_team_id"):
        new = replaced.select(F.col("id").alias(side), F.col("team_id").alias("_now"))
        found = found.join(new, side, "left").withColumn(side, F.coalesce("_now", side)).drop("_now")
    return found.select(*games.columns)
