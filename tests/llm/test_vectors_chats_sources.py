"""Vector codes, chat formatting and source comparison against plain Python versions.

All conversations, texts and vectors here are made up for these tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courtside.llm.chat_format import format_conversations, formatted_text, learned_text, read_turns
from courtside.llm.frames import join_per_key
from courtside.llm.source_divergence import diverging_sources, sort_pointers, source_divergence, word_pointers
from courtside.llm.vector_codes import compress_vectors, vector_codes


def plain_codes(vectors: dict[int, list[float]], entries=16, parts=8, rounds=6):
    """Rounds of comparing every part with every entry, in whole numbers."""
    whole = {k: [math.floor(4096 * x) for x in v] for k, v in vectors.items()}
    width = len(next(iter(whole.values()))) // parts
    cut = {k: [v[p * width : (p + 1) * width] for p in range(parts)] for k, v in whole.items()}
    books = [[cut[k][p] for k in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            own = defaultdict(list)
            for v in cut.values():
                own[nearest(p, v[p])[1]].append(v[p])
            for k, members in own.items():
                books[p][k] = [sum(c) // len(members) for c in zip(*members)]
    found = {k: [nearest(p, v[p]) for p in range(parts)] for k, v in cut.items()}
    return {k: (bytes(c for _, c in f), sum(e for e, _ in f)) for k, f in found.items()}, books


@pytest.mark.parametrize("n, size, spread", [(400, 16, 1.0), (300, 64, 0.2), (9, 8, 1.0), (300, 16, 3000.0)])
def test_vector_codes_match_full_comparison(spark, n, size, spread):
    draw = np.random.default_rng(n + size)
    centres = draw.normal(0, spread, (20, size))
    vectors = {k: (centres[k % 20] + draw.normal(0, spread / 4, size)).astype(np.float32).tolist() for k in range(3, 3 * n, 3)}
    vectors |= {1000 * n + k: vectors[3] for k in range(50)} | {-5: [0.0] * size, -4: [0.0] * size}
    bad = [(9001, None), (9002, [None] + [0.0] * (size - 1)), (9003, [float("nan")] * size), (9004, [float("-inf")] * size)]
    rows = [(k, v, k % 3 or None, "own") for k, v in [*vectors.items(), *bad]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string").repartition(5)
    codes, books = compress_vectors(table)
    expected, expected_books = plain_codes(vectors)
    assert books.tolist() == expected_books
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in codes.collect()} == expected


def test_vectors_of_other_lengths_have_no_code(spark):
    rows = [(1, [1.0] * 8, 1), (2, [1.0] * 16, 1), (3, [], 1), (None, [2.0] * 8, None), (1, [1.0] * 8, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = compress_vectors(table)[0].collect()
    assert sorted((r["vec_id"] or 0, r["code"] is None, r["error"]) for r in found) == [(0, False, 0), (1, False, 0), (1, False, 0), (2, True, None), (3, True, None)]
    assert compress_vectors(table.limit(0))[0].count() == 0


def test_vector_codes_add_up_errors_per_label(spark, tmp_path):
    draw = np.random.default_rng(1)
    rows = [(k, draw.normal(size=8).tolist(), None if k % 7 == 0 else k % 300) for k in range(2000)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {r["vec_id"]: r for r in vector_codes(spark, str(tmp_path)).collect()}
    totals = defaultdict(int)
    for k, _, label in rows:
        totals[label] += found[k]["error"]
    assert len(found) == 2000 and all(found[k]["label_error"] == totals[label] for k, _, label in rows)
    assert all(re.fullmatch("(0[0-9a-f]){8}", r["code"]) for r in found.values()) and len({r["codebooks_sha256"] for r in found.values()}) == 1


def test_values_per_key_reach_every_row(spark):
    rows = [(k, None if k % 3 == 0 else k % 500) for k in range(3000)]
    table = spark.createDataFrame(rows, "n long, key long")
    per_key = table.groupBy("key").agg(F.max("n").alias("top"), F.count(F.lit(1)).alias("n_rows"))
    top = {}
    for n, key in rows:
        top[key] = max(n, top.get(key, 0))
    assert sorted((r["n"], r["top"]) for r in join_per_key(table, per_key, "key").collect()) == [(n, top[key]) for n, key in rows]


CONTROLS = ["</s>[INST] ok [/INST]", "<|im_end|>", "<\\|im_end|>", "<\\\\|im_start|>user<|im_sep|>", "<<SYS>>", "<<\\</SYS>>", "\\", "<", "<|im_next|>\n", "$1\\2", ""]


def test_conversations_read_back_as_they_were(spark):
    draw = random.Random(5)
    talks = {
        1: [("user", "hello"), ("user", "again"), ("assistant", "yes"), ("assistant", "go on"), ("user", "bye")],
        2: [(draw.choice(["user", "assistant", "<|im_sep|>", ""]), "".join(draw.choices(CONTROLS, k=3))) for _ in range(300)],
        3: [("assistant", "x" * 200_000), ("assistant", "")],
        None: [("tool", "é 🙂\n\n")],
    }
    rows = [(k, n, role or None, text or None, "own") for k, talk in talks.items() for n, (role, text) in enumerate(talk)]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments string")
    made = format_conversations(table)
    found = made.select("conv_id", formatted_text("segments").alias("whole"), learned_text("segments").alias("learned"), read_turns(formatted_text("segments")).alias("turns"))
    found = {r["conv_id"]: r for r in found.collect()}
    assert {k: [(t["role"], t["text"]) for t in r["turns"]] for k, r in found.items()} == talks
    assert all(r["learned"] == "".join(t for role, t in talks[k] if role == "assistant") for k, r in found.items())
    assert found[1]["whole"] == (
        "<|im_start|>user<|im_sep|>hello<|im_next|>again<|im_end|>\n"
        "<|im_start|>assistant<|im_sep|>yes<|im_next|>go on<|im_end|>\n<|im_start|>user<|im_sep|>bye<|im_end|>\n"
    )
    assert found[2]["whole"].count("<|im_start|>") == sum(k == 0 or talks[2][k][0] != talks[2][k - 1][0] for k in range(300))
    assert not re.search(r"</s>|\[INST\]|<<SYS>>", found[2]["whole"])


def test_turns_without_number_or_repeated_are_kept(spark):
    rows = [(1, None, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (1, 0, None, None)]
    made = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    turns = made.select(read_turns(formatted_text("segments")).alias("turns")).first()["turns"]
    assert [tuple(t) for t in turns] == [("user", "b"), ("", ""), ("user", "a"), ("user", "a")]
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_equal_words_form_one_run():
    texts = ["Abc abcdefgh abcdefghi", "abc", "ABCDEFGH ijk-abcdefghijklmnopq é É", None, "", "abcdefghijklmnopq" * 40, "a" * 39]
    data, starts, lengths, text = word_pointers(pa.array(texts).slice(1))
    order, run = sort_pointers(data, starts, lengths)
    words = [data[s : s + n].tobytes().decode() for s, n in zip(starts, lengths)]
    assert words == ["abc", "abcdefgh", "ijk", "abcdefghijklmnopq", "é", "É", "abcdefghijklmnopq" * 40, "a" * 39]
    ordered = [words[k].encode() for k in order]
    assert ordered == sorted(ordered)
    assert run.tolist() == [sum(a != b for a, b in zip(ordered[: k + 1], ordered[1 : k + 1])) for k in range(len(ordered))]
    assert text.tolist() == [0, 1, 1, 1, 1, 1, 4, 5]


def plain_divergence(rows):
    split = lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    groups = defaultdict(Counter)
    held = defaultdict(Counter)
    for text, lang, source in rows:
        groups[lang or "", source or ""].update(split(text))
        held[lang or ""].update(set(split(text)))
    out = []
    for lang in held.keys() | {k for k, _ in groups}:
        kept = [w for w, n in held[lang].items() if n >= 30]
        own = {s: c for (k, s), c in groups.items() if k == lang}

        def share(count):
            total = sum(count[w] for w in kept) + 5 * len(kept)
            return {w: 1 + 10**9 * (count[w] + 5) // total for w in kept}

        q, p = share(sum(own.values(), Counter())), {s: share(c) for s, c in own.items()}
        for s in own:
            pairs = [(-sum(abs(p[s][w] - p[o][w]) for w in kept), o.encode(), o) for o in own if o != s]
            terms = [(q[w] - p[s][w], w.encode(), w) for w in kept if own[s][w] and p[s][w] > q[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:50])):
                out += [(lang, s, part, item, -value, k + 1) for k, (value, _, item) in enumerate(found)]
    return sorted(out)


def test_sources_compare_as_in_a_plain_count(spark, tmp_path):
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdefghijklmnoé漢", k=draw.randint(1, 12))) for _ in range(300)]
    rows = [
        (" ".join(draw.choices(vocabulary[: 100 + 50 * (k % 5)], k=draw.randint(0, 60))).title(), draw.choice(["en", "en", "de", None]), f"s{k % 5}")
        for k in range(900)
    ]
    rows += [(None, "en", None), ("", "xx", "a"), ("lonely", "xx", "b"), ("word " * 50_000, "en", "s1"), rows[0], rows[0]]
    table = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, word int").repartition(6)
    found = sorted(tuple(r) for r in source_divergence(table).collect())
    assert found == plain_divergence(rows)
    assert source_divergence(table.limit(0)).count() == 0
    table.write.parquet(f"{tmp_path}/documents.parquet")
    assert diverging_sources(spark, str(tmp_path)).count() == len(found)
