"""Phrases equal those of a plain count of all runs of words."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from shoreline.llm import collocations


def plain_phrases(docs, max_words, min_count, top):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", "".join(c.lower() if c.isascii() else c for c in text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, max_words + 1):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        inside = lambda p, q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        rows = []
        for p, a in frequent.items():
            if not any(len(q) > len(p) and 100 * b >= 50 * a and inside(p, q) for q, b in frequent.items()):
                score, _, left, right = min((1000000 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


@pytest.mark.parametrize("max_words", [2, 3, 4])
def test_phrases_equal_a_plain_count(spark, max_words):
    random.seed(12)
    words = ["river", "River", "old", "stone", "é", "日", "of", "the", "the", ",", "\n", "\t", "x y", "\x1c", "!?"]
    docs = [(" ".join(random.choices(words, k=random.randint(0, 120))), random.choice(["en", "en", "sv", None])) for _ in range(60)]
    docs += docs[:5] * 9 + [(None, "en"), ("", None), ("of the old stone " * 4000, "")]
    table = spark.createDataFrame([(t, l, 1) for t, l in docs], "text string, lang string, n int").repartition(5)
    found = collocations.phrases(table, max_words=max_words, min_count=4, top=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain_phrases(docs, max_words, 4, 40)


def test_chunks_hold_each_run_once_and_repeat_with_their_passage():
    random.seed(13)
    words = [f"w{random.randrange(500)}".encode() for _ in range(4000)]
    chunks = [c.split() for c in collocations.chunks_of(b" ".join(words).decode(), 2)]
    assert [w for c in chunks for w in c[:-2]] == words and len(chunks) > 60
    assert all(a[-2:] == b[:2] for a, b in zip(chunks, chunks[1:]) if len(b) > 3)
    moved = collocations.chunks_of("another start " + b" ".join(words).decode(), 2)
    assert len({b" ".join(c) for c in chunks} - set(moved)) <= 1


def test_scores_of_very_large_counts_are_exact(spark):
    a, l, r = 7_000_000_000_000, 7_000_000_000_001, 9_999_999_999_999
    one = spark.createDataFrame([("en", "x", l), ("en", "y", r)], "lang string, phrase string, n long")
    two = spark.createDataFrame([("en", "x y", a)], one.schema)
    row = collocations._ranked([one, two], one.groupBy("lang").count().withColumnRenamed("count", "n"), 5, 50).first()
    assert row.score == 1000000 * a * a // (l * r)


def test_empty_table(spark):
    assert collocations.phrases(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_runs_of_small_batches_are_added_up_together():
    batch = pa.RecordBatch.from_pydict({"chunk": [b"old stone"] * 3})
    (one,) = collocations._gathered(iter([batch] * 50))
    assert len(one) == 150
    large = pa.RecordBatch.from_pydict({"chunk": [b"x" * (collocations.GATHERED // 2)]})
    assert [len(b) for b in collocations._gathered(iter([large] * 5))] == [2, 2, 1]
