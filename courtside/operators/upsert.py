"""Keyed upsert: the latest version of each key replaces the stored row.

``latest_by_key`` keeps, per key, the row with the greatest ordering value.
``max_by`` aggregates partially on the map side, so a key that holds a third
of a batch collapses to one row per task before the shuffle.

``upsert`` then keeps stored rows whose key the batch does not name and adds
the batch's rows: an anti join plus a union, one shuffle of each side on the
key. Nothing is deleted, and applying the same batch twice gives the same
table.

``identify`` serves sources whose records carry no id: it matches them with stored
rows on other columns, and hands out new ids to the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.ordinal import ordinal


def latest_by_key(batch: DataFrame, key: str | Sequence[str], columns: Sequence[str],
                  order: Column | str) -> DataFrame:
    """Per non-null ``key``, one column or several, the ``columns`` of the row with the
    greatest ``order``."""
    keys = [key] if isinstance(key, str) else list(key)
    order_col = F.col(order) if isinstance(order, str) else order
    values = [c for c in columns if c not in keys]
    picked = (batch.dropna(subset=keys).groupBy(*keys)
              .agg(F.max_by(F.struct(*values), order_col).alias("_v")))
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def upsert(stored: DataFrame, latest: DataFrame, key: str) -> DataFrame:
    """Stored rows not named by ``latest``, plus every row of ``latest``."""
    columns = stored.columns
    kept = stored.join(latest.select(key), key, "left_anti")
    return kept.unionByName(latest.select(*columns))


def identify(latest: DataFrame, stored: DataFrame, key: Sequence[str], id_column: str = "id"
             ) -> DataFrame:
    """``latest``, one row per ``key``, with the ids its rows have or get in ``stored``.

    A row takes the smallest id among stored rows with its key. Rows without such a
    stored row get new ids above all stored ones, in the order of their keys.
    """
    held = stored.dropna(subset=list(key)).groupBy(*key).agg(F.min(id_column).alias(id_column))
    found = latest.join(held, list(key), "left").checkpoint(eager=True)
    top = stored.agg(F.max(id_column)).first()[0] or 0
    added = ordinal(found.where(F.col(id_column).isNull()).drop(id_column), [F.col(c).asc() for c in key], "_n")
    added = added.withColumn(id_column, F.lit(top) + F.col("_n")).drop("_n")
    return found.where(F.col(id_column).isNotNull()).unionByName(added)
