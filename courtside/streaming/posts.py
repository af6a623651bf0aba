"""Posted teams and games read as streams, where a game waits for its teams.

Two streams check the posts and write them to tables, refused ones with their reasons.
A third joins each valid game with its two teams as these become known. The join keeps
games without a partner in its checkpointed state, so they wait across restarts, and
writes each game once, when the later of its teams arrives.

The join's rows are spread by team and request number, so that a team with very many
games does not keep all of them in one task; a team, one small row, goes to each share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.posting import game_posts, team_posts
from courtside.schemas import SUBMISSIONS
from courtside.streaming.feeds import BATCH_BYTES, job_folder, read_feed_stream

#: Shares into which the games of a team are split.
SHARES = 16


def append_stream(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Write what the stream has not written yet to the table at ``path``, each row once."""
    (stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
     .outputMode("append").trigger(availableNow=True).start().awaitTermination())


def games_with_known_teams(games: DataFrame, teams: DataFrame, shares: int = SHARES) -> DataFrame:
    """Valid game posts once a valid post of each of their teams has arrived; both are streams."""
    known = teams.where("valid").select("id").dropDuplicates(["id"]).select(
        "id", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))
    waiting = games.where("valid").withColumn("share", F.pmod("request_id", F.lit(shares)).cast("int"))
    for team in ("home_team_id", "away_team_id"):
        waiting = waiting.join(known.withColumnRenamed("id", team), [team, "share"])
    return waiting.drop("share")


def stream_posts_into(root: str, submissions: DataFrame) -> DataFrame:
    """Take what has arrived of ``submissions``, a stream, and return all valid game posts.

    ``completed_by`` is the request that completed a game: the greatest of its own and the
    first valid ones of its teams, by number. It is NULL while the game waits. Under
    ``root``, ``team_posts`` and ``game_posts`` hold all posts and ``games`` the completed ones.
    """
    spark = submissions.sparkSession
    tables = {"team_posts": team_posts(submissions), "game_posts": game_posts(submissions)}
    for name, checked in tables.items():
        append_stream(checked, f"{root}/{name}", f"{root}/checkpoints/{name}")

    def arriving(name: str) -> DataFrame:
        return spark.readStream.schema(tables[name].schema).parquet(f"{root}/{name}")

    added = games_with_known_teams(arriving("game_posts"), arriving("team_posts"))
    append_stream(added, f"{root}/games", f"{root}/checkpoints/games")

    teams, games = (spark.read.schema(t.schema).parquet(f"{root}/{name}").where("valid") for name, t in tables.items())
    first = teams.groupBy("id").agg(F.min("request_id").alias("first"))
    completed = spark.read.schema(added.schema).parquet(f"{root}/games").select("request_id", "home_team_id", "away_team_id")
    for team in ("home_team_id", "away_team_id"):
        completed = completed.join(first.select(F.col("id").alias(team), F.col("first").alias(f"{team}_first")), team)
    completed = completed.select("request_id", F.greatest("request_id", "home_team_id_first", "away_team_id_first").alias("completed_by"))
    return games.join(completed, "request_id", "left").select(
        "request_id", "game_date", "home_team_id", "home_team_score", "away_team_id", "away_team_score", "completed_by")


def stream_game_posts(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Fill a new store from posts; a posted game waits until both its teams are posted."""
    source = f"{data_dir.rstrip('/')}/submissions*.parquet"
    submissions = read_feed_stream(spark, source, SUBMISSIONS, bytes_per_batch=BATCH_BYTES)
    return stream_posts_into(job_folder(spark, "stream-game-posts", tables_dir), submissions)
