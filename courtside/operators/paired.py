"""Fit a paired-comparison model whose strengths are too many for one machine.

A home side i beats j with probability 1 / (1 + exp(-(h + s_i - s_j))). The fit maximises
the log-likelihood less half the sum of s², by Newton steps; conjugate gradients,
preconditioned with the diagonal, find each step.

Teams are cut into blocks, and each block's vectors are one row of a table. A cell holds
the pairings between two blocks. A pass sends every cell the vectors of its two blocks and
adds up what the cells return for each block. The pairings stay where they are, and the driver
gets a few sums per block. Cells get single precision while a step is sought: the
gradient, which decides where the fit ends, is taken in double precision.
"""

from __future__ import annotations

import itertools
import logging
import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import checkpoint_root, scratch_path
from courtside.sources.store import remove_tree

log = logging.getLogger("courtside.paired")

# Pairings per cell, about: bounds what one task holds.
CELL_PAIRS = 2_000_000
# The fit ends with a step that moves no strength further: what a step leaves is less than
# the square of its length.
LAST_STEP = 1e-4
# Typical error of a strength that is as good as none.
TOLERANCE = 1e-9
# Far more than a fit needs; one that gets here is reported, not returned.
MAX_STEPS, MAX_PASSES = 100, 500

_STATE = "block int, vectors binary, sums array<double>, largest array<double>"


def _packing(blocks: int, width: int):
    """Pairings (hi, ai, n, y) to rows of a cell and its packed pairings."""

    def pack(batches):
        for rows in batches:
            home, away = rows["hi"].to_numpy(), rows["ai"].to_numpy()
            first, second = np.minimum(home // width, away // width), np.maximum(home // width, away // width)
            cell = first * blocks + second
            # A cell numbers the teams of its first block, then those of its second.
            places = [side % width + width * (side // width > first) for side in (home, away)]
            table = np.stack([*places, rows["n"], rows["y"]]).astype(np.int32)
            cells = np.unique(cell)
            yield pd.DataFrame({"cell": cells, "pairs": [table[:, cell == c].tobytes() for c in cells]})

    return pack


def _zeros(width: int):
    """Block numbers to the vectors that a fit starts from."""

    def start(batches):
        for rows in batches:
            for block in rows["id"]:
                yield pd.DataFrame({"block": [block], "vectors": [np.zeros((6, width)).tobytes()], "sums": [[]], "largest": [[]]})

    return start


def _strengths(width: int, alpha: float):
    """Vectors to (idx, strength), the last step made."""

    def read(batches):
        for rows in batches:
            for block, packed in zip(rows["block"], rows["vectors"]):
                x, step, _, direction, _, _ = np.frombuffer(packed).reshape(-1, width)
                yield pd.DataFrame({"idx": block * width + np.arange(width), "strength": x + step + alpha * direction})

    return read


def _pass(blocks: int, width: int, home: float, towards: float, alpha: float, beta: float, move: float | None):
    """The three functions of a pass: send vectors to cells, work on a cell, gather a block.

    A block's vectors are the strengths, the step so far, its residual, the direction, the
    diagonal and the product of matrix and direction. ``alpha`` and ``beta`` finish the
    last pass. With ``move``, strengths move by that part of the step and a new step
    starts from their gradient; else the pass finds the product for the next direction.
    """
    gradient = move is not None
    kind = np.float64 if gradient else np.float32

    def current(packed):
        x, step, residual, direction, diagonal, product = np.frombuffer(packed).reshape(-1, width)
        step = step + alpha * direction
        if gradient:
            return x + move * step, None, None, None, None
        residual = residual - alpha * product
        return x, step, residual, residual / diagonal + beta * direction, diagonal

    def send(batches):
        for rows in batches:
            for block, packed in zip(rows["block"], rows["vectors"]):
                x, _, _, direction, _ = current(packed)
                sent = np.stack([x] if gradient else [x, direction]).astype(kind).tobytes()
                cells = [min(block, other) * blocks + max(block, other) for other in range(blocks)]
                yield pd.DataFrame({"cell": cells, "block": block, "sent": [sent] * blocks})

    def work(pairs: pd.DataFrame, sent: pd.DataFrame) -> pd.DataFrame:
        if pairs.empty:
            return pd.DataFrame(columns=["block", "part", "sums"], dtype=object)
        sent = sent.sort_values("block")
        i, j, n, y = np.hstack([np.frombuffer(p, np.int32).reshape(4, -1) for p in pairs["pairs"]])
        values = np.hstack([np.frombuffer(s, kind).reshape(-1, width) for s in sent["sent"]]).astype(np.float64)
        size = values.shape[1]
        odds = home + values[0][i] - values[0][j]
        chance = 0.5 + 0.5 * np.tanh(odds / 2)
        weight = n * chance * (1 - chance)
        if gradient:
            pull = n * chance - y
            parts = [np.bincount(i, pull, size) - np.bincount(j, pull, size), np.bincount(i, weight, size) + np.bincount(j, weight, size)]
            sums = [float(np.sum(n * np.logaddexp(0, odds) - y * odds)), float(pull.sum()), float(weight.sum())]
        else:
            pull = weight * (towards + values[1][i] - values[1][j])
            parts, sums = [np.bincount(i, pull, size) - np.bincount(j, pull, size)], [float(pull.sum())]
        parts = np.stack(parts).astype(kind)
        return pd.DataFrame({
            "block": sent["block"].to_numpy(),
            "part": [parts[:, k:k + width].tobytes() for k in range(0, size, width)],
            "sums": [sums if k == 0 else [0.0] * len(sums) for k in range(0, size, width)]})

    def gather(state: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
        x, step, residual, direction, diagonal = current(state["vectors"][0])
        total, sums = np.zeros((2 if gradient else 1, width)), np.zeros(3 if gradient else 1)
        for part, some in zip(parts["part"], parts["sums"]):
            total += np.frombuffer(part, kind).reshape(-1, width)
            sums += some
        if gradient:
            residual, diagonal = -total[0] - x, total[1] + 1
            vectors = [x, np.zeros(width), residual, np.zeros(width), diagonal, np.zeros(width)]
            sums[0] += x @ x / 2
            sums, largest = [*sums, residual @ (residual / diagonal)], [0.0, 0.0]
        else:
            product = total[0] + direction
            vectors = [x, step, residual, direction, diagonal, product]
            scaled = product / diagonal
            sums, largest = [*sums, direction @ product, residual @ scaled, product @ scaled], [np.abs(step).max(), np.abs(direction).max()]
        return pd.DataFrame({"block": state["block"], "vectors": [np.stack(vectors).tobytes()], "sums": [sums], "largest": [largest]})

    return send, work, gather


def fit_strengths(pairs: DataFrame, size: int) -> tuple[float, DataFrame]:
    """The home advantage h, and (idx, strength) for teams 0 to ``size`` - 1.

    ``pairs`` has a row per home team ``hi`` and away team ``ai`` that met: ``n`` games, of
    which the home team won ``y``. If only home teams or only away teams ever won, h is
    infinite and all strengths are 0, which is what the optimum tends to.
    """
    spark = pairs.sparkSession
    checkpoint_root(spark)
    pairs = pairs.checkpoint(eager=True)
    known = pairs.agg(F.count(F.lit(1)).alias("pairs"), F.sum("n").alias("n"), F.sum("y").alias("y")).first()
    if not known["pairs"] or known["y"] in (0, known["n"]):
        home = 0.0 if not known["pairs"] else math.inf if known["y"] else -math.inf
        return home, spark.range(size).select(F.col("id").cast("int").alias("idx"), F.lit(0.0).alias("strength"))
    blocks = math.ceil(math.sqrt(2 * known["pairs"] / CELL_PAIRS)) if known["pairs"] > CELL_PAIRS else 1
    width = math.ceil(size / blocks)
    # Kept by cell in a fixed number of partitions, so that no pass has to move them.
    cells = (pairs.mapInPandas(_packing(blocks, width), "cell int, pairs binary")
             .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "cell").persist(StorageLevel.MEMORY_AND_DISK))
    cells.count()
    folder = scratch_path(spark, "paired-fit")
    count = itertools.count()

    def stored(table: DataFrame) -> str:
        path = f"{folder}/{next(count)}"
        table.write.parquet(path)
        return path

    def run(at: str, *how) -> tuple[str, np.ndarray, np.ndarray]:
        """One pass from the vectors stored at a path: where the next are, sums and maxima."""
        state = spark.read.schema(_STATE).parquet(at)
        send, work, gather = _pass(blocks, width, *how)
        parts = (cells.groupBy("cell").cogroup(state.mapInPandas(send, "cell int, block int, sent binary").groupBy("cell"))
                 .applyInPandas(work, "block int, part binary, sums array<double>"))
        path = stored(state.groupBy("block").cogroup(parts.groupBy("block")).applyInPandas(gather, _STATE))
        rows = spark.read.schema(_STATE).parquet(path).select("sums", "largest").collect()
        return path, np.sum([r["sums"] for r in rows], axis=0), np.max([r["largest"] for r in rows], axis=0)

    home = math.log(known["y"] / (known["n"] - known["y"]))
    start = stored(spark.range(blocks).mapInPandas(_zeros(width), _STATE))
    at, (loss, pull, home_diagonal, rz), _ = run(start, home, 0.0, 0.0, 0.0, 0.0)
    remove_tree(spark, start)
    precision = 0.05
    for _ in range(MAX_STEPS):
        # The home advantage is one more unknown; the driver keeps its part of each vector.
        home_step, home_residual = 0.0, -pull
        towards = home_residual / home_diagonal
        rz += home_residual * towards
        gain, alpha, beta, moved = 0.0, 0.0, 0.0, 0.0
        enough = max(precision ** 2 * rz, TOLERANCE ** 2 * home_diagonal)
        passes = 0
        while rz > enough and passes < MAX_PASSES:
            before = at
            at, (product, curve, cross, square), (step, direction) = run(before, home, towards, alpha, beta, None)
            remove_tree(spark, before)
            scaled = product / home_diagonal
            curve, cross, square = curve + towards * product, cross + home_residual * scaled, square + product * scaled
            alpha = rz / curve
            gain += alpha * rz
            home_step, home_residual = home_step + alpha * towards, home_residual - alpha * product
            moved = max(step + alpha * direction, abs(home_step))
            left = max(rz - 2 * alpha * cross + alpha ** 2 * square, 0.0)
            beta, rz = left / rz, left
            towards = home_residual / home_diagonal + beta * towards
            passes += 1
        log.debug("loss %.12g, %d passes, step at most %.3g", loss, passes, moved)
        if moved <= LAST_STEP and passes < MAX_PASSES:
            strengths = (spark.read.schema(_STATE).parquet(at).mapInPandas(_strengths(width, alpha), "idx int, strength double")
                         .where(F.col("idx") < size).checkpoint(eager=True))
            remove_tree(spark, folder)
            cells.unpersist()
            return float(home + home_step), strengths
        # Far from the optimum a whole step can go too far; then half of it is tried.
        part, before, last_loss = 1.0, at, loss
        while True:
            at, (loss, pull, home_diagonal, rz), _ = run(before, home + part * home_step, 0.0, alpha, 0.0, part)
            if loss <= last_loss - 1e-4 * part * gain + 1e-12 * abs(last_loss):
                break
            remove_tree(spark, at)
            part /= 2
        remove_tree(spark, before)
        home += part * home_step
        # The closer the optimum, the more is a precise step worth.
        precision = min(max(0.01 * moved ** 2, 1e-5), 0.05)
    raise RuntimeError("the home-win model did not converge")
