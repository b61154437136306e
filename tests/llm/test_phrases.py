"""Phrase mining against counting every phrase, on small texts made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetstar.llm import phrases


def every_phrase(rows):
    """Counts by language of all phrases of up to three words, and of all words."""
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            found = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(found)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(found[i : i + n]) for i in range(len(found) - n + 1))
    return counts, words


def best_phrases(rows, min_count, top):
    result = []
    counts, words = every_phrase(rows)
    for lang, of in counts.items():
        frequent = {p: a for p, a in of.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in frequent.items()):
                continue
            score, k = min((1_000_000 * a * a // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        ranked = enumerate(sorted(scored)[:top], 1)
        result += [(lang, i, p.decode(), -a, left, right, words[lang], -score) for i, (score, a, p, left, right) in ranked]
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(3)
    words = ["of", "the", "House", "é", "x1", "漢字", "a\u00a0b", *"klmnopqrst"]
    texts = [" ".join(draw.choice(words, draw.integers(1, 60)).tolist()).replace(" k ", ", ").replace(" l ", "\t") for _ in range(200)]
    odd = [None, "", "  \n", ".", "New York City! " * 300, "..of,,the\vof the", "one"]
    return [(t, ["en", None, "de"][i % 3]) for i, t in enumerate([*texts, *odd, *texts[:5]])]


@pytest.mark.parametrize("sample", [0.0, 0.3, 1.0])
def test_collocations_equal_counting_everything_whatever_the_sample_holds(spark, rows, sample):
    docs = spark.createDataFrame([(t, lang, "x", 1) for t, lang in rows], "text string, lang string, phrase string, times int").repartition(3)
    found = phrases.collocations(phrases.frequent_phrases(docs, sample=sample, bitmap_bits=18), top=40)
    assert sorted(tuple(r) for r in found.collect()) == best_phrases(rows, 10, 40)


def test_longer_phrases_are_counted_too(spark):
    docs = spark.createDataFrame([("a b c d e. " * 12, "en"), ("b c d", "en")], "text string, lang string")
    found = {r["phrase"]: r["times"] for r in phrases.frequent_phrases(docs, max_words=5).where("words > 2").collect()}
    assert found == {"a b c": 12, "b c d": 13, "c d e": 12, "a b c d": 12, "b c d e": 12, "a b c d e": 12}


def test_counts_too_large_for_one_row_stay_exact(spark):
    docs = spark.createDataFrame([("ab cd ef. " * 70_001, "en"), ("ab cd", "en")], "text string, lang string")
    found = {r["phrase"]: r["times"] for r in phrases.frequent_phrases(docs, min_count=70_002).where("words > 0").collect()}
    assert found == {"ab": 70_002, "cd": 70_002, "ab cd": 70_002}


def test_scores_stay_exact_beyond_64_bits(spark):
    big = 3_000_000_019
    counts = [("en", 0, "", 9 * big), ("en", 1, "a", big + 2), ("en", 1, "b", big + 1), ("en", 2, "a b", big)]
    found = phrases.collocations(spark.createDataFrame(counts, "lang string, words int, phrase string, times long")).collect()
    assert [r["score"] for r in found] == [1_000_000 * big * big // ((big + 2) * (big + 1))]


def test_no_documents_have_no_phrases(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert phrases.collocations(phrases.frequent_phrases(docs)).count() == 0
