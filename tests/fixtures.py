"""Small hand-built league used by the rule tests.

Eight teams (two share a name, one has no colour) and eight games covering a
home win, an away win, a shared date, a draw, a self-game, a NULL score, NULL
team ids and an old game.
"""

from __future__ import annotations

import datetime as dt

from courtside.schemas import GAMES, TEAMS

TEAM_ROWS = [
    (1, "Alder", "Northby", "teal"),
    (2, "Birch", "Eastby", "white"),
    (3, "Cedar", "Southby", "amber"),
    (4, "Dune", "Westby", "sand"),
    (5, "Elm", "Upton", None),
    (6, "Fir", "Lowton", "olive"),
    (7, "Grove", "Midton", "grey"),
    (8, "Dune", "Farton", "rust"),
]

D = dt.date
GAME_ROWS = [
    (1, D(2024, 10, 15), 1, 2, 100, 90),
    (2, D(2024, 10, 17), 2, 3, 95, 105),
    (3, D(2024, 10, 17), 3, 1, 88, 92),
    (4, D(2024, 10, 19), 4, 8, 99, 99),
    (5, D(2024, 10, 21), 6, 6, 110, 103),
    (6, D(2024, 10, 23), 7, 1, None, 80),
    (7, D(2024, 10, 25), None, 2, 120, 100),
    (8, D(2019, 1, 5), 2, None, 85, 86),
]

EXPECTED_RANKING = [
    (1, 1, "Alder", 2, 0, 4, 14),
    (2, 2, "Birch", 0, 4, 4, -41),
    (3, 6, "Fir", 1, 1, 3, 7),
    (4, 3, "Cedar", 1, 1, 3, 6),
    (5, 5, "Elm", 0, 0, 0, None),
    (6, 7, "Grove", 0, 0, 0, None),
    (7, 4, "Dune", 0, 0, 0, 0),
    (8, 8, "Dune", 0, 0, 0, 0),
]


def league(spark):
    return spark.createDataFrame(TEAM_ROWS, TEAMS), spark.createDataFrame(GAME_ROWS, GAMES)
