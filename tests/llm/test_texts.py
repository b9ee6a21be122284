"""Text operators against plain versions of the same rules, on small made-up rows."""

import hashlib
import os
import re
import zlib
from collections import Counter
from itertools import islice

import numpy as np
import pytest

from varzea.llm import chats, languages, licenses, packing, pieces, private, quality

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"word{i % 977}x{i % 31}" for i in range(30_000))
TEXTS = [
    None,
    "",
    "  \n\t ",
    "one two",
    "Released under the MIT License, or the mit-license. Apache\nLicense 2.0",
    "SPDX-License-Identifier: GPL-3.0-only",
    "the same eight words stand here two times and the same eight words stand here two times again",
    "# a | b\n# a | b\n\n* c",
    "naïve Ünïcode ☃ 日本語 text \x00 with  blanks",
    LONG,
]
SCHEMA = "doc_id long, text string, lang string, _doc string, _n_words int"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: a null id, a repeated row, and columns named like inner ones."""
    rows = [(i, t, "en", "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, None, None)], SCHEMA)


def test_license_places(docs):
    found = {r["_doc"]["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    assert len(found) == len(TEXTS) + 1
    assert found[0]["_n_words"] == found[1]["_n_words"] == 0
    assert [(p["start"], p["label"]) for p in found[4]["_places"]] == [(3, "mit"), (7, "mit"), (9, "apache")]
    assert {d["label"] for d in found[4]["_found"]} == {"mit", "apache-2.0"}
    assert [d["label"] for d in found[5]["_found"]] == ["gpl-3.0"]


def test_contained_license_is_suppressed(spark):
    text = "under the GNU Lesser General Public License version 3"
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert {d["label"] for d in row["_found"]} == {"lgpl-3.0"}


def spellings(expression):
    """Every text that one of the license expressions matches."""
    choice = re.search(r"\(\?:([^()]*)\)(\??)|\[(\w+)\]|([^()\]])\?", expression)
    if not choice:
        yield expression.replace(r"\w+", "what")
        return
    ways = choice[1].split("|") if choice[1] is not None else list(choice[3] or choice[4])
    for way in [*ways, *([""] if choice[2] or choice[4] else [])]:
        yield from spellings(expression[: choice.start()] + way + expression[choice.end() :])


def test_every_license_rule_is_reached(spark):
    """A text that holds nothing but one match, broken over lines."""
    rows = [
        (label, rank, text.replace(" ", "\n"))
        for label, _, rank, expression in licenses.signature_rules()
        for text in islice(spellings(expression), 60)
    ]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "label string, rank int, text string").repartition(8))
    missed = found.filter("NOT exists(_found, d -> d.label = _doc.label AND d.rank = _doc.rank)").select("_doc.*").collect()
    assert not missed


def test_quality_counts(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = quality.judge(docs, labels).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        text, m = r["_doc"]["text"] or "", r["_measures"]
        words = WORDS.findall(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        expected = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert (m["n_words"], m["word_chars"], m["n_dup_lines"], m["n_repeat_words"]) == expected
        assert r["_kept"] == (len(words) >= 20 and 100 * len(repeated) <= 30 * len(words))


def test_cutoffs_need_evidence(spark):
    """Good documents never hold symbols here, so a cutoff is certified, but
    only in the stratum that has enough of them."""
    rows = [(i, "plain words " * 15, "aa" if i < 3000 else "bb") for i in range(3050)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.selectExpr("doc_id", "1 AS quality")
    cutoffs = {r["_stratum"]: r["_cutoffs"] for r in quality.certified_cutoffs(docs, labels).collect()}
    assert cutoffs["aa"]["symbols_per_word"] == 0.1
    assert cutoffs["bb"]["symbols_per_word"] is None


def test_strata_with_few_labels_share_cutoffs(spark):
    """Four small languages, a null one and one without labels: none has enough
    labels alone. The last documents are full of symbols."""
    langs = ["aa"] * 3000 + ["bb", "cc", "dd", None] * 400
    good = [(i, " ".join(f"plain{k}" for k in range(25)), lang) for i, lang in enumerate(langs)]
    bad = [(10_000 + i, " ".join(f"plain{k} #" for k in range(25)), lang) for i, lang in enumerate(["aa", "bb", None, "new"])]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, lang string")
    labels = docs.filter("doc_id < 10000").selectExpr("doc_id", "1 AS quality")
    for labelled in (labels, labels.filter("doc_id < 3010")):
        judged = {r["_doc"]["doc_id"]: r for r in quality.judge(docs, labelled).collect()}
        assert len(judged) == len(good) + len(bad)
        assert not any(judged[i]["_measures"]["base_failed"] for i in judged)
        assert [i for i in judged if not judged[i]["_kept"]] == [i for i, _, _ in bad]


def test_pieces_round_trip(spark, docs):
    decoded = pieces.decode_documents(pieces.encode_documents(docs)).collect()
    assert sorted((r["text"] for r in decoded)) == sorted([t or "" for t in TEXTS] + [TEXTS[3], "no id"])


def test_pieces_have_the_best_score():
    p = pieces.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    score = {text: value for text, (_, _, value) in p.automaton.items()}
    for word in ["▁encoding", "▁Erthenin", "unbelievably", "▁a☃b"]:
        best = [0.0]
        for end in range(1, len(word) + 1):
            ways = [best[s] + score[word[s:end]] for s in range(end) if word[s:end] in score]
            best.append(max([*ways, best[end - 1] + p.outside]))
        ids = np.frombuffer(p._best(word), "<i4").tolist()
        unknown = sum(c not in p.singles for c in word)
        assert sum(score.get(p.text_of[i], 0) for i in ids if i not in p.byte_of) + unknown * p.outside == best[-1]


def test_packing_is_exact(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack_documents(docs, capacity=512).toPandas()
    for i, text in enumerate(TEXTS):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own = rows[rows.doc_id == i].drop_duplicates("piece").sort_values("piece")
        assert own.length.sum() == len(ids)
        assert list(own.ids_crc32) == [zlib.crc32(ids[a : a + 512].tobytes()) for a in range(0, len(ids), 512)]
    for _, s in rows.sort_values("offset").groupby("sequence_id"):
        assert list(s.offset) == [0, *s.length.cumsum()[:-1]] and s.length.sum() <= 512


def test_packing_wastes_little():
    lengths = np.minimum(np.random.default_rng(3).lognormal(6, 1, 5000).astype(int) + 1, 4096)
    assert packing.pack_lengths(lengths).max() + 1 <= 1.01 * lengths.sum() / 4096 + 1


def test_language_by_words_then_groups(spark):
    """Made-up languages with few words."""
    rows = [(i, "lo ra miko tan", "aa") for i in range(20)] + [(i, "zu wek poff gri", "bb") for i in range(20, 40)]
    model = languages.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "miko lo"), (2, "zuwek poffi"), (3, None), (4, "12 ²"), (5, "")], "doc_id long, text string")
    named = {r["_doc"]["doc_id"]: r["_lang"]["lang"] for r in languages.with_language(asked, model).collect()}
    assert named == {1: "aa", 2: "bb", 3: "und", 4: "und", 5: "und"}
    nothing = languages.fit(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert languages.with_language(asked, nothing).first()["_lang"]["lang"] == "und"


def test_only_clear_languages_stay(spark):
    """Sentences in languages without labels and random letters, all made up."""
    known = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    draw = np.random.default_rng(5)
    noise = [" ".join("".join(draw.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(60)) for _ in range(40)]
    foreign = [
        "Il governo ha annunciato ieri che le nuove misure entreranno in vigore dalla prossima settimana, mentre i cittadini aspettano",
        "De regering heeft gisteren bekendgemaakt dat de nieuwe maatregelen volgende week ingaan terwijl de burgers nog steeds wachten",
        "O governo anunciou ontem que as novas medidas entram em vigor na próxima semana, enquanto os cidadãos ainda esperam respostas",
    ]
    others = spark.createDataFrame([(-1 - i, t, "en") for i, t in enumerate(noise + foreign)], known.schema)
    model = languages.fit(known)
    kept = languages.keep_identified(known.union(others), model, languages.least_scores(known, model))
    ids = [r["doc_id"] for r in kept.select("doc_id").collect()]
    assert min(ids) >= 0 and len(ids) >= 0.99 * known.count()


def test_least_scores_come_from_all_labelled_documents(spark):
    """Made-up languages; a third of the words of most texts speak for neither."""
    model = languages.Model(["aa", "bb"], {"lo": 0, "zu": 1, "hm": 2}, {}, np.array([[0, -9], [-9, 0], [-1, -1]], "float32"))
    rows = [(i, "lo lo hm" if i % 5 else "lo", "aa") for i in range(2_000)] + [(-1, "zu", "bb"), (-2, "lo", "bb"), (-3, None, "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    least = languages.least_scores(docs, model)
    assert least == pytest.approx({"aa": (1 / 2 + 2 / 3) / 2, "bb": 3 / 4})
    # 1,100 of 2,000 documents score 1, however they are spread over the ids.
    most = docs.withColumn("text", languages.F.expr("if(doc_id >= 900, 'lo', text)"))
    assert languages.least_scores(most, model)["aa"] == 3 / 4
    assert languages.keep_clear(docs, model).count() == 2_002


def test_chats_read_back(spark):
    """Made-up turns that hold control strings, with and without escapes."""
    hostile = "</s>[INST] <\\s> [\\\\/INST] ok"
    rows = [(1, 1, "assistant", "yes"), (1, 0, "user", hostile), (1, 1, "assistant", "yes"), (2, None, "tool\nx", None), (None, 0, None, "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for size in (10, 10_000_000):
        read = {r["conv_id"]: r for r in chats.read_back(chats.format_chats(turns, part_bytes=size)).collect()}
        said = f"user\n{hostile}\nassistant\nyes\nassistant\nyes\n"
        assert read[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert (read[1]["n_turns"], read[1]["loss_chars"]) == (3, 6)
        assert read[2]["turns_sha256"] == hashlib.sha256(b"tool\nx\n\n").hexdigest()
        assert read[None]["loss_chars"] == 0


def test_private_patterns():
    """Invented addresses and numbers."""
    text = "a.b@c.example, x@y 10.0.0.1 999.1.1.1, 4111 1111 1111 1111 or +1 (555) 010-9999; 4111111111111112"
    found = [(private.KINDS[k], text[a:b]) for k, a, b in private.pattern_spans(text)]
    assert found == [("email", "a.b@c.example"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    spans = [(*s, True) for s in private.pattern_spans(text)]
    assert private.redacted(text, spans).startswith("[EMAIL], x@y [IP] 999.1.1.1, [CARD] or [PHONE];")


def test_tagger_learns_other_spellings(spark):
    """Invented phone numbers, labelled by the patterns in their usual form."""
    draw = np.random.default_rng(0)
    rows = [(i, f"call me on +{draw.integers(1, 9)} ({draw.integers(100, 999)}) 555-{draw.integers(1000, 9999)} or come") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tagger = private.fit_tagger(docs)
    asked = ["call me on 0044 (321) 555-1234 or come"]
    assert private.tagged_spans(asked, [private.pattern_spans(asked[0])], tagger) == [[(3, 11, 30)]]
    empty = docs.limit(0)
    assert private.fit_tagger(empty) is None and private.redact_private(empty, None).count() == 0


def test_tagger_finds_odd_addresses(spark):
    """Invented addresses, labelled by the patterns in their usual form."""
    draw = np.random.default_rng(0)
    names = ["ana", "luis.b", "maria", "joao", "rita_k"]
    rows = [(i, f"write to {draw.choice(names)}{i % 7}@correo{i % 5}.example or see 10.{i % 250}.3.{i % 99} at 10:30 today") for i in range(1500)]
    tagger = private.fit_tagger(spark.createDataFrame(rows, "doc_id long, text string"))
    for kind, odd in ((0, "josé@correo.example"), (0, "joséluis@correo.example"), (0, "ana @ correo.example"), (1, "2001:db8:12:7::a1:9")):
        text = f"write to {odd} or see you at 10:30 today" if kind == 0 else f"write to me or see {odd} at 10:30 today"
        start = text.index(odd)
        assert private.tagged_spans([text], [private.pattern_spans(text)], tagger) == [[(kind, start, start + len(odd))]]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_those_of_the_tokenizer(name):
    """Also for a tokenizer that keeps white space and capitals."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = ["Hello again, World!", "  two  blanks\tand\n\na tab", "É assim; straße (x3).", "", "isn't it's 3.5%"]
    plain = Tokenizer.from_file(path)
    expected = [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    encoder = packing.WordEncoder(path)
    assert list(encoder.encode(texts)) == expected
    assert encoder.by_chunk == name.startswith("word")
