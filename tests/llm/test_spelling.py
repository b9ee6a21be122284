"""Spelling variants against a comparison of all pairs. Words are made up."""

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

from varzea.llm import spelling


def one_edit(word, letters):
    """All words that one edit makes of ``word``."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    made = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (made | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def plain_variants(words, min_letters, ratio):
    counts = {w: n for w, n in collections.Counter(words).items() if w and len(w) >= min_letters and n >= 2}
    letters = {c for w in counts for c in w}
    near = {w: [v for v in one_edit(w, letters) if v in counts] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None))
    return rows


@pytest.mark.parametrize("letters,min_letters", [("ab", 1), ("aàb\U0001f600", 3)])
def test_equals_comparison_of_all_pairs(spark, letters, min_letters):
    """Few letters, so that most words have many neighbours and repeated letters."""
    draw = np.random.default_rng(len(letters))
    distinct = {"".join(draw.choice(list(letters), draw.integers(1, 8))) for _ in range(250)}
    words = [w for w in sorted(distinct) for _ in range(int(draw.choice([1, 2, 3, 6, 20, 41, 200])))] + [None, "", ""]
    frame = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(5)
    found = spelling.spelling_variants(frame, min_letters=min_letters, ratio=3).collect()
    assert len(found) == len({r["word"] for r in found})
    assert set(map(tuple, found)) == plain_variants(words, min_letters, 3)


def test_chains_ties_and_empty_tables(spark):
    counts = {"Straßen": 2, "Strassen": 20, "Strasser": 20, "Straasen": 200, "xStraasen": 3000, "very" * 9000: 2, "very" * 9000 + "x": 40}
    words = [w for w, n in counts.items() for _ in range(n)]
    frame = spark.createDataFrame([(w,) for w in words], "word string")
    found = {r["word"]: r for r in spelling.spelling_variants(frame).collect()}
    assert found["Strassen"]["form"] == "Straasen" and found["Strassen"]["root"] == "xStraasen"
    assert found["Straßen"]["form"] is None
    assert found["very" * 9000]["form"] == "very" * 9000 + "x"
    assert spelling.spelling_variants(frame.limit(0)).count() == 0


def test_words_of_a_text(spark):
    texts = [(0, "ÉCOLIERS et Écoliers, naïvement! 7letters x_abcdefgh straße×straßen"), (1, None), (2, "")]
    found = spark.createDataFrame(texts, "i int, t string").select("i", F.explode(spelling.long_runs(F.col("t"))).alias("w"))
    assert [r["w"] for r in found.collect()] == ["Écoliers", "Écoliers", "naïvement", "letters", "abcdefgh", "straße×straßen"]
