"""Source mixing against a plain restatement. Documents are made up for these tests."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from varzea.llm import mixing


def plain_targets(sizes, weights, mix_size=1.5, most=2):
    """Shares by weight; the excess over a source's limit goes to the others."""
    targets = dict.fromkeys(sizes, 0.0)
    left, stopped = sum(sizes.values()) * mix_size, set()
    while left > 1e-6:
        sharing = [s for s in sizes if s not in stopped]
        total = sum(weights[s] for s in sharing)
        for s in sharing:
            targets[s] += left * weights[s] / total
        left = 0.0
        for s in sharing:
            if targets[s] >= most * sizes[s]:
                left += targets[s] - most * sizes[s]
                targets[s] = float(most * sizes[s])
                stopped.add(s)
    return targets


@pytest.fixture(scope="module")
def documents(spark):
    draw = np.random.default_rng(3)
    rows = []
    for i in range(3000):
        source = ["news", "blogs", "été", None, "zoo", "lawyers"][min(draw.integers(0, 12), 5)]
        rows.append((i, source, int(draw.integers(0, 60)), float(draw.choice([0.1, 1.0, 4.0]))))
    rows += [(5000, "only", 900, None), (5001, "empty", 0, 1.0), (5002, "empty", None, -1.0), (5000, "only", 900, None)]
    return rows, spark.createDataFrame(rows, "doc_id long, source string, size long, quality_weight double")


def test_targets_and_budgets(documents):
    rows, frame = documents
    sizes = {}
    for _, source, size, _ in rows:
        sizes[source] = sizes.get(source, 0) + (size or 0)
    order = sorted((s for s in sizes if s is not None)) + [None]
    targets = plain_targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    found = mixing.mix_documents(frame.selectExpr("*", "1 AS step", "2 AS left", "'x' AS of")).collect()
    assert len(found) == len(rows)
    taken = dict.fromkeys(sizes, 0)
    for r in found:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(targets[r["source"]])
        assert r["epochs"] * r["size"] <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in sizes)
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mixing.mix_documents(frame.repartition(7)).collect()), key=str)


def test_only_one_document_is_cut(documents):
    """Within a source, documents are drawn in order of their keys."""
    _, frame = documents
    drawn = mixing.mix_documents(frame).filter("epochs * size < taken AND taken < (epochs + 1) * size")
    assert drawn.groupBy("source").count().filter("count > 1").count() == 0


def test_better_documents_are_drawn_more_often(spark):
    rows = spark.range(20_000).selectExpr("id AS doc_id", "'a' AS source", "10L AS size", "if(id % 2 = 0, 4.0, 1.0) AS quality_weight")
    mixed = mixing.mix_documents(rows, mix_size=0.2)
    share = mixed.groupBy((F.col("doc_id") % 2).alias("odd")).agg((F.sum("taken") / F.sum("size")).alias("share"))
    shares = {r["odd"]: r["share"] for r in share.collect()}
    # In the limit 1 - exp(-4x) and 1 - exp(-x), where their mean is 0.2.
    assert shares[0] == pytest.approx(0.313, abs=0.02)
    assert shares[1] == pytest.approx(0.087, abs=0.02)


def test_sizes_labels_and_empty_tables(spark):
    texts = ["", None, " a\tb\n", "x y z", "\x0b\x0cone\r\ntwo ", "w " * 100_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counted = {r[0]: r[1] for r in rows.select("doc_id", mixing.word_count(F.col("text"))).collect()}
    assert counted == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts)}
    labels = spark.createDataFrame([(0, 1), (1, 0), (1, 1), (2, None), (None, 1)], "doc_id long, quality int")
    weights = {r[0]: r[1] for r in mixing.labelled_weights(rows.select("doc_id"), labels).collect()}
    assert weights[0] == 1.0 and weights[1] == pytest.approx(0.55) and weights[2] == weights[5] == pytest.approx((1 + 0.55 + 1) / 3)
    empty = rows.selectExpr("doc_id", "'a' AS source", "0L AS size", "1.0 AS quality_weight")
    assert mixing.mix_documents(empty.limit(0)).count() == 0
    assert [r["taken"] for r in mixing.mix_documents(empty.limit(1)).collect()] == [0]
