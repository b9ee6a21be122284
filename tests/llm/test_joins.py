"""Joins and searches against brute force, on small made-up rows."""

import datetime as dt
import re

import numpy as np
import pytest

from varzea.llm import components, neighbours, overlaps, urls


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def _components(rows):
    root = {d: d for d, _ in rows}
    changed = True
    while changed:
        changed = False
        for a, x in rows:
            for b, y in rows:
                x_, y_ = _shingles(x), _shingles(y)
                if x_ and 100 * len(x_ & y_) >= 75 * len(x_ | y_) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


@pytest.mark.parametrize("largest_group", [1000, 6])
def test_near_duplicates(spark, monkeypatch, largest_group):
    """Chains of edits, exact copies, a shared passage, short and empty texts."""
    monkeypatch.setattr(overlaps, "GROUP_DOCUMENTS", largest_group)
    draw = np.random.default_rng(2)
    passage = " ".join(f"shared{i}" for i in range(30))
    rows = [(0, None), (1, ""), (2, "A b"), (3, "a B"), (4, "a b c")]
    for family in range(5):
        words = [f"w{x}" for x in draw.integers(0, 5000, 80)]
        for _ in range(8):
            words[draw.integers(0, 80)] = f"edit{len(rows)}"
            rows.append((len(rows), " ".join(words) + (f" {passage}" if family < 3 else "")))
    rows.append((len(rows), rows[10][1]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS component_id", "1 AS n")
    found = {r["doc_id"]: r for r in overlaps.similar_documents(docs).collect()}
    expected = _components(rows)
    assert {d: r["component_id"] for d, r in found.items()} == expected
    assert all(found[d]["n_shingles"] == len(_shingles(t)) for d, t in rows)
    if largest_group == 1000:
        kept = overlaps.keep_one_of_each_group(docs.unionAll(docs))
        assert kept.columns == docs.columns
        assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))


def test_neighbours(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(600, 8)).round(3).tolist()
    vectors[50:90] = [vectors[50]] * 40
    rows = [(i, v) for i, v in enumerate(vectors)]
    rows += [(600, None), (700, [0.0] * 8), (800, [float("nan")] * 8), (900, [None] * 8), (1000, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, neighbours.F.col("vec_id") % 50 == 0).collect()
    matrix, hits = np.array(vectors, "float32").astype(float), 0
    for q in range(0, 600, 50):
        away = np.sqrt(((matrix - matrix[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(600), away)) if i != q][:10]
        mine = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert np.allclose([r["score"] for r in mine], [away[r["vec_id"]] for r in mine], rtol=1e-12)
        hits += len({r["vec_id"] for r in mine} & set(best))
        if q == 50:
            assert [r["vec_id"] for r in mine] == list(range(51, 61))
    assert hits >= 0.9 * 120
    assert {r["query_id"] for r in found} == set(range(0, 600, 50))
    assert neighbours.nearest_neighbours(table.limit(0), neighbours.F.lit(True)).count() == 0


def test_lists_apply_as_of_the_capture(spark):
    """Invented hosts on a list that changes in March and June."""
    day = lambda month: dt.datetime(2024, month, 1)
    entries = spark.createDataFrame(
        [("ads", "bad.example", True, day(3)), ("ads", "bad.example", False, day(6)), ("own", "ok.example/x", True, day(1)), ("own", None, True, day(1))],
        "list string, pattern string, added boolean, at timestamp",
    )
    asked = [
        (1, "https://www.bad.example/a?b#c", day(2), False),
        (2, "https://www.bad.example/a?b#c", day(3), True),
        (3, "http://user@BAD.example:80", day(6), False),
        (4, "http://notbad.example/", day(4), False),
        (5, "http://ok.example/x/y", day(4), True),
        (6, "http://ok.example/xy", day(4), False),
        (7, None, day(4), False),
        (8, "no url", None, False),
    ]
    captures = spark.createDataFrame([r[:3] for r in asked + asked[:2]], "page_id long, url string, fetched_at timestamp")
    judged = urls.judge_captures(captures, entries).collect()
    assert len(judged) == 10
    assert {r["page_id"]: r["blocked"] for r in judged} == {r[0]: r[3] for r in asked}


def test_listed_paths_keep_their_case(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [(1, "http://EXAMPLE.com/Ads/1", day), (2, "http://example.com/ads/1", day), (3, "http://a.example.com./v1./x", day)]
    captures = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp")
    listed = [("x", "Example.com/Ads/", True, day), ("x", "A.example.com//v1.", True, day), ("x", "/ads", True, day)]
    entries = spark.createDataFrame(listed, "list string, pattern string, added boolean, at timestamp")
    found = {r["page_id"]: r["pattern"] for r in urls.judge_captures(captures, entries).collect()}
    assert found == {1: "example.com/Ads", 2: None, 3: "a.example.com/v1."}


@pytest.mark.parametrize("size", [1, 3, 8, 100])
def test_small_tables_lose_no_neighbour(spark, size):
    draw = np.random.default_rng(size)
    vectors = draw.normal(size=(size, 4)).tolist()
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(frame, neighbours.F.col("vec_id") < 3).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    for q in range(min(size, 3)):
        near = sorted((float(np.linalg.norm(np.subtract(v, vectors[q]))), i) for i, v in enumerate(vectors) if i != q)
        assert found.get(q, []) == [i for _, i in near[:10]]


def test_frequent_shingles_are_counted_in_all_documents(spark):
    """A passage in 20 documents is frequent wherever they stand; what reaches the
    caller is one bit a slot."""
    passage = " ".join(f"shared{i}" for i in range(30))
    for first in (0, 1_000, 2_000):
        rows = [(first + i, f"{passage} " + " ".join(f"own{first + i}x{j}" for j in range(40))) for i in range(20)]
        bits = overlaps.frequent_slots(spark.createDataFrame(rows, "doc_id long, text string"))
        assert bits.nbytes == overlaps.SLOTS // 8
        slots = overlaps.shingle_sets(overlaps.pa.array([passage]))[0] % overlaps.SLOTS
        assert np.unpackbits(bits)[slots].all() and np.unpackbits(bits).sum() == len(slots) == 26


def test_documents_stay_only_in_groups_that_partners_need(spark):
    """Sets 5 and 6 share nearly all heads, as do 7 and 8. Each also shares one with
    set 1, too few for partners, so that does not bring them together."""
    pairs = [(5, 100), (6, 100), (7, 200), (8, 200)]
    rows = [(i, 80, [i, *range(first, first + 30)]) for i, first in pairs] + [(1, 80, [i for i, _ in pairs])]
    groups = overlaps._meeting(spark.createDataFrame(rows, "id long, n long, heads array<int>"))
    assert sorted(map(tuple, groups.collect())) == [(5, 5), (5, 6), (7, 7), (7, 8)]


def test_equal_upper_halves_of_heads_lose_no_link():
    """The last heads of both sets look alike, though they are not."""
    heads = [np.array([2, 4, 6, 8], "int16"), np.array([2, 4, 8, 8], "int16")]
    assert overlaps.possible_classes(np.array([8, 8]), heads).tolist() == [0, 0]


def test_links_in_star_form_take_no_round(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "stored", lambda df, name: written.append(name) or df.localCheckpoint())
    stars = spark.createDataFrame([(2, 1), (3, 1), (5, 4)], "a long, b long")
    found = components.connected_components(stars)
    assert sorted(map(tuple, found.collect())) == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)] and len(written) == 1
    chain = spark.createDataFrame([(i + 1, i) for i in range(20)], "a long, b long")
    assert {tuple(r) for r in components.connected_components(chain).collect()} == {(i, 0) for i in range(21)}


def test_joins_by_id_broadcast_no_table_of_ids(spark):
    """What is broadcast has a fixed size, however many ids are joined."""
    docs = spark.range(100).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    members = spark.range(0, 200, 2).selectExpr("id % 3 AS slot", "id")
    joined = overlaps._with_texts(members, docs)
    plan = joined._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [id" in plan
    assert not re.search(r"BroadcastHashJoin \[id", plan)
    assert sorted(map(tuple, joined.collect())) == sorted((i % 3, i, f"text {i}") for i in range(0, 100, 2))


def test_components_broadcast_no_links(spark, monkeypatch):
    plans = []

    def noted(df, job):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return stored(df, job)

    stored = components.stored
    monkeypatch.setattr(components, "stored", noted)
    links = spark.createDataFrame([(i, i + 1) for i in range(5)], "a long, b long")
    assert {tuple(r) for r in components.connected_components(links).collect()} == {(i, 0) for i in range(6)}
    assert len(plans) > 1 and not any("Broadcast" in p for p in plans)
