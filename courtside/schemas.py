"""Declared tables: schema, key and warehouse constraints.

The stored tables use 64-bit ids and 32-bit scores. Text limits are the
warehouse's column widths (team name and city 100 characters, colour 50).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DateType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


TEAMS = _struct(("id", LongType()), ("name", StringType()), ("city", StringType()),
                ("primary_color", StringType()))

GAMES = _struct(("id", LongType()), ("game_date", DateType()),
                ("home_team_id", LongType()), ("away_team_id", LongType()),
                ("home_team_score", IntegerType()), ("away_team_score", IntegerType()))

RANKING = _struct(("rank", LongType()), ("team_id", LongType()), ("team_name", StringType()),
                  ("wins", IntegerType()), ("losses", IntegerType()),
                  ("points", IntegerType()), ("score_differential", IntegerType()))

_FEED_HEAD = (("seq", LongType()), ("fetched_at", TimestampType()),
              ("timestamp", TimestampType()))

GAME_FEED = _struct(*_FEED_HEAD, *[(f.name, f.dataType) for f in GAMES.fields])
TEAM_FEED = _struct(*_FEED_HEAD, *[(f.name, f.dataType) for f in TEAMS.fields])

FEED_PAGES = _struct(("fetch_id", LongType()), ("endpoint", StringType()),
                     ("page", IntegerType()), ("fetched_at", TimestampType()),
                     ("body", StringType()))

SUBMISSIONS = _struct(("request_id", LongType()), ("received_at", TimestampType()),
                      ("endpoint", StringType()), ("body", StringType()))

LOOKUP_REQUESTS = _struct(("request_id", LongType()), ("requested_at", TimestampType()),
                          ("endpoint", StringType()), ("key", LongType()))

CURSORS = _struct(("endpoint", StringType()), ("last_timestamp", TimestampType()))

# What repeated syncs leave behind: the last run that loaded each game, and per run
# and endpoint the cursor it sent and the records it received.
GAME_RUNS = _struct(("id", LongType()), ("last_run", IntegerType()))
SYNC_RUNS = _struct(("run", IntegerType()), ("endpoint", StringType()),
                    ("cursor_sent", TimestampType()), ("records", LongType()))

# Ids of teams that were merged into another team, and that team's id.
REPLACED_IDS = _struct(("id", LongType()), ("team_id", LongType()))


@dataclass(frozen=True)
class TableSpec:
    """A stored table: its schema, key column and declared constraints."""

    name: str
    schema: StructType
    key: str
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


TEAMS_SPEC = TableSpec("teams", TEAMS, "id", not_null=("name", "city"),
                       max_length={"name": 100, "city": 100, "primary_color": 50})
GAMES_SPEC = TableSpec("games", GAMES, "id", not_null=("game_date",))
RANKING_SPEC = TableSpec("ranking", RANKING, "rank")

# Fixed schemas of every table the jobs read, by table name.
SCHEMAS: dict[str, StructType] = {
    "teams": TEAMS,
    "games": GAMES,
    "ranking_snapshot": RANKING,
    "game_feed": GAME_FEED,
    "team_feed": TEAM_FEED,
    "feed_pages": FEED_PAGES,
    "submissions": SUBMISSIONS,
    "lookup_requests": LOOKUP_REQUESTS,
    "cursors": CURSORS,
    "game_runs": GAME_RUNS,
    "sync_runs": SYNC_RUNS,
    "replaced_ids": REPLACED_IDS,
}

__all__ = [
    "TEAMS", "GAMES", "RANKING", "GAME_FEED", "TEAM_FEED", "FEED_PAGES", "SUBMISSIONS",
    "LOOKUP_REQUESTS", "CURSORS", "GAME_RUNS", "SYNC_RUNS", "REPLACED_IDS", "TableSpec", "TEAMS_SPEC",
    "GAMES_SPEC", "RANKING_SPEC", "SCHEMAS",
]
