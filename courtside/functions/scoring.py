"""Ranking arithmetic, date keys and report text as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ranking_points(wins: Column, losses: Column) -> Column:
    """Two points per win, one per loss, none per draw."""
    return 2 * wins + losses


def game_date_key(game_date: Column) -> Column:
    """A date as its eight-digit lookup key text, YYYYMMDD."""
    return F.date_format(game_date, "yyyyMMdd")


def date_from_key(key: Column) -> Column:
    """The date named by an eight-digit YYYYMMDD number; NULL for anything else.

    Keys are parsed rather than formatting the stored column, so an equality
    on the stored ``game_date`` can still be pushed to the Parquet scan.
    """
    return F.when(key.between(10000101, 99991231),
                  F.try_to_date(key.cast("string"), "yyyyMMdd"))


def report_line(rank: Column, team_name: Column, team_id: Column, points: Column,
                score_differential: Column) -> Column:
    """'Rank R: N (ID: T) - Points: P, Score Differential: D'; NULL prints as None."""
    def shown(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("None"))

    return F.concat(F.lit("Rank "), shown(rank), F.lit(": "), shown(team_name),
                    F.lit(" (ID: "), shown(team_id), F.lit(") - Points: "), shown(points),
                    F.lit(", Score Differential: "), shown(score_differential))
