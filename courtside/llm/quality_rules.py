"""Quality rules for texts, compiled from a table of thresholds into Spark columns.

Everything runs as built-in expressions inside one projection over the texts;
no user function and no shuffle is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 5
BLANKS = " \\t-\\r"
SYMBOLS = "#*$%&|<>"
#: Frequent function words of languages in Latin letters: English, German, French, Spanish,
#: Italian, Portuguese, Dutch, Swedish, Polish, Czech, Turkish and Indonesian.
STOP_WORDS = (
    "the of and to in a is that for with as was on are this by be it from or "
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als "
    "de la le et les des en un du une que est pour dans qui par sur au avec "
    "el y los se del las por con una su para es al lo como no "
    "di che il non per sono della "
    "o do da em um uma não os "
    "het een van dat niet op zijn "
    "och att det som på är av inte "
    "i w z na się nie jest że "
    "v je že s ve byl jako "
    "ve bir bu da için ile çok "
    "yang dan di dari untuk ini itu"
).split()  # the same word may serve several languages
#: Share of other than Latin letters in a text from which on these words say nothing about it.
OTHER_SCRIPT = 0.3

#: (name of the measure, least, most); None leaves that side open.
THRESHOLDS: tuple[tuple[str, float | None, float | None], ...] = (
    ("n_words", 10, None),
    ("repeated_share", None, 0.2),
    ("mean_word_length", 2, 15),
    ("symbol_share", None, 0.1),
    ("capital_share", None, 0.5),
    ("stop_word_share", 0.02, None),
    ("duplicate_line_share", None, 0.5),
)


def _measured(docs: DataFrame) -> DataFrame:
    """Adds the counts that the rules need, each step reading the columns of the one before."""
    docs = docs.withColumns(
        {
            "_words": F.filter(F.split("_text", f"[{BLANKS}]+"), lambda x: x != ""),
            "_lines": F.filter(F.split("_text", "\n"), lambda x: x.rlike(f"[^{BLANKS}]")),
        }
    )
    windows = F.transform(
        F.when(F.size("_words") >= WINDOW, F.sequence(F.lit(0), F.size("_words") - WINDOW)).otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(WINDOW))),
    )
    docs = docs.withColumn("_windows", windows)
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    numbered = F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    docs = docs.withColumn("_sorted", F.when(repeats, F.sort_array(numbered)))
    twice = F.filter("_sorted", lambda x, i: x["h"].eqNullSafe(F.get("_sorted", i - 1)["h"]) | x["h"].eqNullSafe(F.get("_sorted", i + 1)["h"]))
    docs = docs.withColumn("_starts", F.sort_array(F.transform(twice, lambda x: x["i"])))
    # Each repeated window adds the words that the one before it does not hold.
    covered = F.aggregate(
        "_starts",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda s, i: F.struct((i + WINDOW).alias("end"), (s["n"] + i + WINDOW - F.greatest(s["end"], i)).alias("n")),
    )["n"]
    return docs.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace("_text", f"[^{SYMBOLS}]+", "")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
            "n_stop_words": F.size(F.filter("_words", lambda w: w.isin(*dict.fromkeys(STOP_WORDS)))).cast("long"),
            "n_other_letters": F.length(F.regexp_replace("_text", "[\\P{L}\\p{IsLatin}]+", "")).cast("long"),
            "n_capitals": F.length(F.regexp_replace("_text", "[^\\p{Lu}]+", "")).cast("long"),
        }
    ).drop("_text", "_words", "_lines", "_windows", "_sorted", "_starts")


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def measures() -> dict[str, Column]:
    """The figures that a threshold table may name; one that is NULL breaks no rule."""
    return {
        "n_words": F.col("n_words"),
        "repeated_share": _share("n_repeat_words", "n_words"),
        "mean_word_length": _share("word_chars", "n_words"),
        "symbol_share": _share("n_symbols", "n_words"),
        "capital_share": _share("n_capitals", "word_chars"),
        # One is added so that a few short sentences are not judged by chance.
        "stop_word_share": F.when(
            _share("n_other_letters", "word_chars") < OTHER_SCRIPT, (F.col("n_stop_words") + 1) / F.greatest(F.col("n_words"), F.lit(1))
        ),
        "duplicate_line_share": _share("n_dup_lines", "n_lines"),
    }


def broken_rules(thresholds: tuple[tuple[str, float | None, float | None], ...] = THRESHOLDS) -> Column:
    """Names of the measures outside their thresholds, as one array column."""
    known, checks = measures(), []
    for name, least, most in thresholds:
        outside = F.lit(False)
        if least is not None:
            outside = outside | (known[name] < least)
        if most is not None:
            outside = outside | (known[name] > most)
        checks.append(F.when(outside, F.lit(name)))
    return F.array_compact(F.array(*checks))


def apply_quality_rules(docs: DataFrame, text: str = "text", thresholds: tuple[tuple[str, float | None, float | None], ...] = THRESHOLDS) -> DataFrame:
    """``docs`` with its counts and ``broken_rules``, empty for a text that passes.

    Null and empty texts have no words and break the rule on length. Columns of
    ``docs`` that share a name with a count are replaced; repeated rows stay.
    """
    # Under a name of their own, the caller's columns meet none that the counts are built from.
    counted = _measured(docs.select(F.struct(*docs.columns).alias("_row"), F.coalesce(F.col(text), F.lit("")).alias("_text")))
    judged = counted.withColumn("broken_rules", broken_rules(thresholds))
    added = [c for c in judged.columns if c != "_row"]
    kept = [F.col("_row")[c].alias(c) for c in docs.columns if c.lower() not in added]
    return judged.select(*kept, *added)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the counts behind the quality rules and whether it is kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    judged = apply_quality_rules(docs)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.size("broken_rules") == 0)).alias("kept"),
        "broken_rules",
    )
