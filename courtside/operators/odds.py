"""Chances of the final ranking, from drawing the games still to be decided many times.

Every draw decides each open game by its home-win probability and ranks all teams by
the rules of the power ranking. What a draw says of a game follows from a hash of
the game, the draw and a seed, so that the result does not depend on partitioning.

A team ends on few different points. It has one row for each of them, with one bit per draw
that says where it ends there. Sorted by the ranking order, these rows rank the teams in all
draws at once: a team's rank in a draw is the number of rows up to its own that have the
draw's bit. So the work and storage follow from the teams and open games, not from the draws
of every team.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators import ranking as rk
from courtside.session import checkpoint_root

#: A probability from so many draws is off by 0.011 on average at most; by 0.05 hardly ever.
DRAWS = 2000
TOP = 10
# Rows whose bits a task unpacks at once.
ROWS_AT_ONCE = 512


def _places(draws: int):
    """Rows (team_id, won), sorted by team, to one row per team and number of points gained.

    ``won`` says for each draw whether the team wins the game.
    """
    def row(team: int, gain: np.ndarray) -> Iterator[tuple]:
        for points in np.unique(gain):
            yield team, int(points), np.packbits(gain == points).tobytes()

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("team_id", pa.int64()), ("gain", pa.int64()), ("draws", pa.binary())])
        team, gain = None, None
        for batch in batches:
            ids = batch.column("team_id").to_numpy(zero_copy_only=False)
            won = batch.column("won").flatten().to_numpy(zero_copy_only=False).reshape(len(ids), draws)
            starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]]) if len(ids) else []
            found = []
            for start, end in zip(starts, [*starts[1:], len(ids)]):
                # The winner gets 2 points, the loser 1.
                more = won[start:end].sum(axis=0, dtype=np.int64) + (end - start)
                if ids[start] == team:
                    gain += more
                    continue
                if team is not None:
                    found.extend(row(team, gain))
                team, gain = int(ids[start]), more
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)
        if team is not None:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*row(team, gain)), schema)], schema=schema)

    return tally


def _unpacker(draws: int):
    """A function that gives the draws of some rows at a time as 0 and 1; NULL stands for all."""
    every = np.packbits(np.ones(draws, bool)).tobytes()

    def unpack(column: pa.Array) -> Iterator[np.ndarray]:
        for start in range(0, len(column), ROWS_AT_ONCE):
            packed = b"".join(every if v is None else v for v in column.slice(start, ROWS_AT_ONCE).to_pylist())
            yield np.unpackbits(np.frombuffer(packed, np.uint8).reshape(-1, len(every)), axis=1, count=draws)

    return unpack


def _ranks_of_draws(places: DataFrame, draws: int) -> DataFrame:
    """(team_id, draws, ranks, top) per row of ``places``: in how many draws it holds, the sum
    of the team's ranks in them, and in how many it is among the first ``TOP``.

    As in ``ordinal``, the sorted rows are checkpointed, counted per partition and then
    numbered from there; here every draw has its own count.
    """
    spark, unpack = places.sparkSession, _unpacker(draws)
    tagged = (places.repartitionByRange(*rk.rank_order()).sortWithinPartitions(*rk.rank_order())
              .select("team_id", "draws", F.spark_partition_id().alias("part")).checkpoint(eager=True))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = None, np.zeros(draws, np.int64)
        for batch in batches:
            if batch.num_rows:
                part = batch.column("part")[0].as_py()
            for bits in unpack(batch.column("draws")):
                total += bits.sum(axis=0, dtype=np.int64)
        if part is not None:
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "n": pa.array([total.tobytes()], pa.binary())})

    # One row of a number per draw for each partition.
    before, offsets = np.zeros(draws, np.int64), {}
    for part, n in sorted(map(tuple, tagged.select("part", "draws").mapInArrow(count, "part int, n binary").collect())):
        offsets[part] = before
        before = before + np.frombuffer(n, np.int64)
    shared = spark.sparkContext.broadcast(offsets)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if last is None:
                last = shared.value[batch.column("part")[0].as_py()]
            held, ranks, top = [], [], []
            for bits in unpack(batch.column("draws")):
                rank = np.cumsum(bits, axis=0, dtype=np.int64) + last
                last = rank[-1].copy()
                rank *= bits
                held.append(bits.sum(axis=1, dtype=np.int64))
                ranks.append(rank.sum(axis=1))
                top.append(((rank > 0) & (rank <= TOP)).sum(axis=1))
            yield pa.RecordBatch.from_arrays([batch.column("team_id"), *[pa.array(np.concatenate(c), pa.int64()) for c in (held, ranks, top)]],
                                             names=["team_id", "draws", "ranks", "top"])

    return tagged.mapInArrow(number, "team_id long, draws long, ranks long, top long")


def final_ranking_odds(teams: DataFrame, games: DataFrame, forecast: DataFrame,
                       draws: int = DRAWS, seed: int = 1) -> DataFrame:
    """team_id, points_now, expected_points, expected_rank and top_ten for every team.

    ``forecast`` has the open games with ``p_home``. Each brings a win to one team and
    a loss to the other, and leaves score differentials as they are. The first two
    columns are exact, the others means over all draws.
    """
    spark = teams.sparkSession
    checkpoint_root(spark)
    now = rk.with_points(rk.team_stats(teams, games)).checkpoint(eager=True)
    open_games = forecast.select("id", "home_team_id", "away_team_id", "p_home").checkpoint(eager=True)
    sides = open_games.select("id", "p_home", F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.lit(True).alias("home"), F.col("p_home").alias("p_win")),
        F.struct(F.col("away_team_id").alias("team_id"), F.lit(False).alias("home"), (1 - F.col("p_home")).alias("p_win")))))
    expected = sides.groupBy("team_id").agg(F.sum(1 + F.col("p_win")).alias("gain"))

    def won(draw):
        chance = F.pmod(F.xxhash64("id", draw, F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
        return (chance < F.col("p_home")) == F.col("home")

    # Rows are few bytes but take long to draw, so adaptive execution would give them to few tasks.
    by_team = sides.repartition(max(spark.sparkContext.defaultParallelism, 1), "team_id").sortWithinPartitions("team_id")
    gains = (by_team.select("team_id", F.transform(F.sequence(F.lit(1), F.lit(draws)), won).alias("won"))
             .mapInArrow(_places(draws), "team_id long, gain long, draws binary"))
    places = now.select("team_id", "points", "score_differential").join(gains, "team_id", "left").select(
        "team_id", "score_differential", (F.col("points") + F.coalesce("gain", F.lit(0))).alias("points"), "draws")
    odds = _ranks_of_draws(places, draws).groupBy("team_id").agg(
        (F.sum("ranks") / F.sum("draws")).alias("expected_rank"), (F.sum("top") / F.sum("draws")).alias("top_ten"))
    return (now.select("team_id", F.col("points").alias("points_now")).join(expected, "team_id", "left").join(odds, "team_id")
            .select("team_id", "points_now", (F.col("points_now") + F.coalesce("gain", F.lit(0.0))).alias("expected_points"),
                    "expected_rank", "top_ten"))
