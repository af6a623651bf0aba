"""Export records as JSON Lines files, every declared field written, NULL as null."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_json_records(df: DataFrame, path: str) -> None:
    """One JSON object per row; dates as ISO text; NULL fields kept as null."""
    (df.write.mode("overwrite").option("ignoreNullFields", "false")
     .option("dateFormat", "yyyy-MM-dd").json(path))
