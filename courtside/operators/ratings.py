"""Team rating models: Elo replay, Massey least squares, and a home-win model.

Massey ratings solve the least-squares normal equations, a graph Laplacian
system, by conjugate gradients over DataFrames. The home-win model is fitted
to games reduced to one row per ordered (home, away) pair; its strengths stay in
tables, so neither the driver nor a task ever holds those of all teams.

Elo is a strict replay in date order: each game's update depends on every
earlier game of both teams. Leagues whose teams never meet don't depend on each
other, so they are replayed side by side. A league's games are numbered in replay
order and cut into blocks of bounded size; these run one after another, each in one
task that receives only its own games and the current ratings of their teams.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.graph import components
from courtside.operators.laplacian import solve_laplacian
from courtside.operators.ordinal import ordinal
from courtside.operators.paired import fit_strengths
from courtside.operators.seasons import season_of
from courtside.session import checkpoint_root, scratch_path
from courtside.sources.store import remove_tree

ELO_START, ELO_K, ELO_SCALE = 1500.0, 20.0, 400.0
# Games per block of a replay: bounds the rows one task holds.
ELO_CHUNK = 1_000_000


def rated_games(teams: DataFrame, games: DataFrame, decided: bool = True) -> DataFrame:
    """Games between two different known teams (with both scores when ``decided``)."""
    ids = teams.select("id")
    home, away = F.col("home_team_id"), F.col("away_team_id")
    g = games.where(home.isNotNull() & away.isNotNull() & (home != away))
    if decided:
        g = g.where(F.col("home_team_score").isNotNull() & F.col("away_team_score").isNotNull())
    return (g.join(ids.withColumnRenamed("id", "home_team_id"), "home_team_id", "left_semi")
            .join(ids.withColumnRenamed("id", "away_team_id"), "away_team_id", "left_semi"))


def team_index(teams: DataFrame) -> DataFrame:
    """(team_id, idx): teams numbered 0..T-1 in an order that mixes leagues and ages.

    Ranges of numbers then hold about equally many games.
    """
    numbered = ordinal(teams.select(F.col("id").alias("team_id")).distinct(),
                       [F.xxhash64("team_id").asc(), F.col("team_id").asc()], "_n")
    return numbered.select("team_id", (F.col("_n") - 1).cast("int").alias("idx"))


def massey_ratings(teams: DataFrame, games: DataFrame) -> DataFrame:
    """Least-squares ratings, centred on zero within each connected league.

    The normal equations of sum (r_home - r_away - margin)^2 are L r = b with
    L the Laplacian of the games graph (weights: games per pair) and b each
    team's summed margin; they are solved by conjugate gradients.
    """
    checkpoint_root(teams.sparkSession)
    used = rated_games(teams, games)
    home, away = F.col("home_team_id"), F.col("away_team_id")
    margin = F.col("home_team_score").cast("double") - F.col("away_team_score").cast("double")
    edges = (used.groupBy(F.least(home, away).alias("a"), F.greatest(home, away).alias("b"))
             .agg(F.count(F.lit(1)).cast("double").alias("w")).checkpoint(eager=True))
    rhs = (used.select(F.inline(F.array(
        F.struct(home.alias("node"), margin.alias("m")),
        F.struct(away.alias("node"), (-margin).alias("m")))))
        .groupBy("node").agg(F.sum("m").alias("b")))
    solved = solve_laplacian(edges, rhs)
    labels = components(solved.select("node"), edges.select("a", "b"))
    with_label = solved.join(labels, "node")
    means = with_label.groupBy("label").agg(F.avg("x").alias("_mean"))
    centred = with_label.join(means, "label").select(
        F.col("node").alias("team_id"), (F.col("x") - F.col("_mean")).alias("rating"))
    return (teams.select(F.col("id").alias("team_id")).distinct()
            .join(centred, "team_id", "left")
            .select("team_id", F.coalesce("rating", F.lit(0.0)).alias("rating")))


def strength_of_schedule(teams: DataFrame, games: DataFrame) -> DataFrame:
    """(team_id, games, schedule_strength): the mean rating of the opponents a team met.

    Least squares makes the margins of a team's games add up to what the ratings
    predict, so the mean is its own rating less its mean margin. This takes one sum per
    team and no join of games with opponents. It is NULL for a team without games.
    """
    home, away = F.col("home_team_id"), F.col("away_team_id")
    margin = F.col("home_team_score").cast("long") - F.col("away_team_score").cast("long")
    margins = (rated_games(teams, games).select(F.inline(F.array(
        F.struct(home.alias("team_id"), margin.alias("margin")),
        F.struct(away.alias("team_id"), (-margin).alias("margin")))))
        .groupBy("team_id").agg(F.count(F.lit(1)).alias("games"), F.avg("margin").alias("margin")))
    return massey_ratings(teams, games).join(margins, "team_id", "left").select(
        "team_id", F.coalesce("games", F.lit(0)).alias("games"), (F.col("rating") - F.col("margin")).alias("schedule_strength"))


def won_games(teams: DataFrame, games: DataFrame) -> DataFrame:
    """Games with a winner between two different known teams, and ``won``: 1 for home."""
    used = rated_games(teams, games).where(F.col("home_team_score") != F.col("away_team_score"))
    return used.withColumn("won", (F.col("home_team_score") > F.col("away_team_score")).cast("double"))


def _numbered(games: DataFrame, index: DataFrame) -> DataFrame:
    """Games with the team numbers ``hi`` and ``ai`` of their sides."""
    return (games.join(index.select(F.col("team_id").alias("home_team_id"), F.col("idx").alias("hi")), "home_team_id")
            .join(index.select(F.col("team_id").alias("away_team_id"), F.col("idx").alias("ai")), "away_team_id"))


def _home_win_fit(numbered: DataFrame, size: int) -> tuple[float, DataFrame]:
    """Home advantage and (idx, strength) of the model of numbered games with a winner."""
    return fit_strengths(numbered.groupBy("hi", "ai").agg(
        F.count(F.lit(1)).alias("n"), F.sum("won").cast("long").alias("y")), size)


def _with_odds(numbered: DataFrame, home: float, strengths: DataFrame) -> DataFrame:
    """Numbered games with ``odds``, the log-odds of a home win.

    The strengths are shuffled: a broadcast would pass all of them through the driver.
    """
    strengths = strengths.hint("shuffle_hash")
    return (numbered.join(strengths.select(F.col("idx").alias("hi"), F.col("strength").alias("_home")), "hi")
            .join(strengths.select(F.col("idx").alias("ai"), F.col("strength").alias("_away")), "ai")
            .withColumn("odds", F.lit(home) + F.col("_home") - F.col("_away")).drop("_home", "_away"))


def home_win_model(teams: DataFrame, games: DataFrame) -> DataFrame:
    """Rows (term, value): 'home' with the home advantage, then one per team id."""
    index = team_index(teams).checkpoint(eager=True)
    home, strengths = _home_win_fit(_numbered(won_games(teams, games), index), index.count())
    return teams.sparkSession.createDataFrame([("home", home)], "term string, value double").unionByName(
        index.join(strengths, "idx").select(F.col("team_id").cast("string").alias("term"), F.col("strength").alias("value")))


def game_outcome_forecast(teams: DataFrame, games: DataFrame) -> DataFrame:
    """Home-win probability of every stored game not yet decided."""
    open_games = rated_games(teams, games, decided=False).where(
        F.col("home_team_score").isNull() | F.col("away_team_score").isNull())
    index = team_index(teams).checkpoint(eager=True)
    fitted = _home_win_fit(_numbered(won_games(teams, games), index), index.count())
    return _with_odds(_numbered(open_games, index), *fitted).select(
        "id", "game_date", "home_team_id", "away_team_id", (1 / (1 + F.exp(-F.col("odds")))).alias("p_home"))


def season_forecasts(teams: DataFrame, games: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """Per season, how well a model of all earlier games forecasts its games.

    Returns season, train_games, test_games, log_loss, brier and base_log_loss, the
    loss of the plain share of home wins. The measures are NULL without test games or
    unless both home and away wins are there to learn from. Each season's model sees
    only games before it; all share one numbering of the teams.
    """
    spark = teams.sparkSession
    index = team_index(teams).checkpoint(eager=True)
    size = index.count()
    played = _numbered(won_games(teams, games), index).select("hi", "ai", "won", season_of(F.col("game_date")).alias("season")).checkpoint(eager=True)
    known = [(r["season"], r["n"], r["won"]) for r in played.groupBy("season").agg(F.count(F.lit(1)).alias("n"), F.sum("won").alias("won")).collect()]

    @inheritable_thread_target(spark)
    def measured(season: int) -> tuple:
        n_train = sum(n for s, n, _ in known if s < season)
        home_wins = sum(won for s, _, won in known if s < season)
        n_test = sum(n for s, n, _ in known if s == season)
        if not n_test or not 0 < home_wins < n_train:
            return season, n_train, n_test, None, None, None
        fitted = _home_win_fit(played.where(F.col("season") < season), size)
        scored = _with_odds(played.where(F.col("season") == season), *fitted)
        # Log-odds of what happened, so that no probability is rounded to 0 or 1.
        odds = F.col("odds") * (2 * F.col("won") - 1)
        loss = F.when(odds > 0, F.log1p(F.exp(-odds))).otherwise(F.log1p(F.exp(odds)) - odds)
        share = home_wins / n_train
        base = -F.log(F.when(F.col("won") == 1, F.lit(share)).otherwise(F.lit(1 - share)))
        return season, n_train, n_test, *scored.agg(F.avg(loss), F.avg(F.pow(1 - F.exp(-loss), 2)), F.avg(base)).first()

    # A fit is many short jobs in a row, so those of several seasons fill the cluster together.
    with ThreadPoolExecutor(max(len(seasons), 1)) as pool:
        rows = list(pool.map(measured, seasons))
    return spark.createDataFrame(rows, "season int, train_games long, test_games long, log_loss double, brier double, base_log_loss double")


def _month_replayer(start_rating: float = ELO_START, k: float = ELO_K, scale: float = ELO_SCALE):
    """The replay of one block of games, as a closure so it ships to executors by value.

    It works on arrays of numbers, so a game takes some hundred bytes.
    """

    def replay(games: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        games = games.sort_values("_n")
        n = len(games)
        # Each game's home side, then its away side.
        sides = games[["home_team_id", "away_team_id"]].to_numpy().ravel()
        ids, sides = np.unique(sides, return_inverse=True)
        sides = sides.astype(np.int32)
        start = start.set_index("team_id").reindex(ids)
        rating = start["rating"].fillna(start_rating).to_numpy(np.float64, copy=True)
        home_score, away_score = games["home_team_score"].to_numpy(), games["away_team_score"].to_numpy()
        results = np.where(home_score > away_score, 1.0, np.where(home_score == away_score, 0.5, 0.0))
        after = np.empty(2 * n)
        for game in range(n):
            home, away = sides[2 * game], sides[2 * game + 1]
            h, a = float(rating[home]), float(rating[away])
            expected = 1.0 / (1.0 + 10.0 ** ((a - h) / scale))
            delta = k * (float(results[game]) - expected)
            rating[home] = after[2 * game] = h + delta
            rating[away] = after[2 * game + 1] = a - delta
        # By team, in replay order: a month ends where the next row has another team or month.
        order = np.argsort(sides, kind="stable")
        team, month = sides[order], np.repeat(games["month"].to_numpy(), 2)[order]
        first = np.searchsorted(team, np.arange(len(ids)))
        ends = np.flatnonzero(np.r_[(team[1:] != team[:-1]) | (month[1:] != month[:-1]), n > 0])
        team = team[ends]
        played = start["games"].fillna(0).to_numpy(np.int64)[team] + ends - first[team] + 1
        return pd.DataFrame({"team_id": ids[team], "month": month[ends], "rating": after[order[ends]], "games": played})

    return replay


def elo_months(teams: DataFrame, games: DataFrame, chunk: int = ELO_CHUNK) -> DataFrame:
    """(team_id, month, rating, games) at the end of every month in which a team played.

    Games are replayed by date, then id, every team from 1500; ``games`` counts those up to
    then. The numbered games are written once as a table partitioned by block in the shared
    checkpoint folder. A step replays one block of every league and adds its ratings to a
    second table; what later steps need of them is checkpointed.
    """
    spark = teams.sparkSession
    checkpoint_root(spark)
    home, away = F.col("home_team_id"), F.col("away_team_id")
    used = rated_games(teams, games).select(
        "id", "game_date", (F.year("game_date") * 12 + F.month("game_date") - 1).alias("month"),
        "home_team_id", "away_team_id", "home_team_score", "away_team_score").checkpoint(eager=True)
    if used.count() > chunk:
        pairs = used.select(F.least(home, away).alias("a"), F.greatest(home, away).alias("b")).distinct()
        leagues = components(teams.select(F.col("id").alias("node")).distinct(), pairs)
        used = used.join(leagues.select(F.col("node").alias("home_team_id"), F.col("label").alias("league")), "home_team_id")
    else:  # one task can replay them all
        used = used.withColumn("league", F.lit(0).cast("long"))
    numbered = ordinal(used, [F.col("game_date").asc(), F.col("id").asc()], "_n", ("league",)) \
        .withColumn("_block", F.floor((F.col("_n") - 1) / chunk).cast("long"))
    blocks, months = scratch_path(spark, "elo-blocks"), scratch_path(spark, "elo-months")
    numbered.write.partitionBy("_block").parquet(blocks)
    numbered = spark.read.schema(numbered.schema).parquet(blocks)
    found = "team_id long, month int, rating double, games long"
    state = spark.createDataFrame([], "team_id long, rating double, games long")
    last = numbered.agg(F.max("_block")).first()[0]
    steps = range(0 if last is None else last + 1)
    replay = _month_replayer()
    for step in steps:
        part = numbered.where(F.col("_block") == step)
        playing = part.select(F.col("league").alias("of_league"), F.explode(F.array(home, away)).alias("team_id")).distinct()
        start = state.join(playing, "team_id").select("of_league", *state.columns)
        part = part.select("league", "_n", "month", "home_team_id", "away_team_id", "home_team_score", "away_team_score")
        (part.groupBy("league").cogroup(start.groupBy("of_league"))
         .applyInPandas(replay, found).write.parquet(f"{months}/step={step}"))
        if step < steps[-1]:
            latest = (spark.read.schema(found).parquet(f"{months}/step={step}")
                      .groupBy("team_id").agg(F.max_by("rating", "games").alias("rating"), F.max("games").alias("games")))
            state = state.join(latest, "team_id", "left_anti").unionByName(latest).checkpoint(eager=True)
    if not steps:
        return spark.createDataFrame([], "team_id long, month date, rating double, games long")
    # A month can end one block and begin the next.
    ends = (spark.read.schema(found).parquet(*[f"{months}/step={step}" for step in steps])
            .groupBy("team_id", "month").agg(F.max_by("rating", "games").alias("rating"), F.max("games").alias("games"))
            .withColumn("month", F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)))
            .checkpoint(eager=True))
    # The ratings are checkpointed; the tables this run wrote can go.
    remove_tree(spark, blocks)
    remove_tree(spark, months)
    return ends


def elo_ratings(teams: DataFrame, games: DataFrame, chunk: int = ELO_CHUNK) -> DataFrame:
    """(team_id, rating, games) per team after replaying all games."""
    last = elo_months(teams, games, chunk).groupBy("team_id").agg(
        F.max_by("rating", "month").alias("rating"), F.max("games").alias("games"))
    return (teams.select(F.col("id").alias("team_id")).distinct().join(last, "team_id", "left")
            .select("team_id", F.coalesce("rating", F.lit(ELO_START)).alias("rating"), F.coalesce("games", F.lit(0)).alias("games")))


def elo_history(teams: DataFrame, games: DataFrame, chunk: int = ELO_CHUNK) -> DataFrame:
    """(month, team_id, rating, games) at the end of every month from the first game to the last.

    A team keeps its rating through months without games, and has 1500 before its first.
    """
    played = elo_months(teams, games, chunk)
    first, last = played.agg(F.min("month"), F.max("month")).first()
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    new = (teams.select(F.col("id").alias("team_id")).distinct()
           .join(played.where(F.col("month") == first), "team_id", "left_anti")
           .select("team_id", first.alias("month"), F.lit(ELO_START).alias("rating"), F.lit(0).cast("long").alias("games")))
    following = F.lead("month").over(Window.partitionBy("team_id").orderBy("month"))
    held = played.unionByName(new).withColumn("until", F.coalesce(F.add_months(following, -1), last))
    return held.select(F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"),
                       "team_id", "rating", "games")
