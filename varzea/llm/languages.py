"""Language identification by known words first, then ever shorter letter groups.

The model holds, for each language, how frequent its words are and how frequent
groups of one to five letters are inside them. A word of a text is looked up
whole. Only if it is unknown do its groups of five letters speak for it, then
those of four, down to single letters. The language with the largest sum of log
frequencies wins.

The model is fitted on a bounded number of labelled documents per language, so
it has a fixed size and can be sent to every worker. Prediction runs row by row
over whole texts without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from varzea.llm.shingles import text_blocks
from varzea.llm.tables import corpus_table
from varzea.workspace import stored

UNKNOWN = "und"
LONGEST_GROUP = 5
LETTERS = re.compile(r"[^\W\d_]+")
SMOOTHING = 0.5
CACHED_WORDS = 200_000


@dataclass(frozen=True)
class Fit:
    """Bounds of the fitted model: labelled documents read per language, and
    words and letter groups kept per language, most frequent first."""

    documents: int = 4_000
    words: int = 30_000
    groups: int = 30_000


@dataclass
class Model:
    """``words`` and ``groups`` map a string to its row in ``rows``, the log
    frequencies by language."""

    languages: list[str]
    words: dict[str, int] = field(default_factory=dict)
    groups: dict[str, int] = field(default_factory=dict)
    rows: np.ndarray = field(default_factory=lambda: np.zeros((0, 0), "float32"))


def _most_frequent(counts: DataFrame, keep: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "item")
    return counts.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= keep).drop("_rank")


def fit(labelled: DataFrame, bounds: Fit = Fit()) -> Model:
    """Learns from ``labelled`` (``doc_id``, ``text``, ``lang``). Rows without
    text or language are left out; without any row the model knows nothing."""
    rows = labelled.filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return Model([])
    # The same documents on every run: those with the smallest hashes.
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, bounds.documents / n))])
    drawn = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")])
    split = drawn.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("item")).filter("item != ''")
    words = split.groupBy("lang", "item").agg(F.count("*").alias("n"))
    size = F.length("item")
    groups = (
        words.select("lang", "item", "n", F.explode(F.sequence(F.lit(1), F.lit(LONGEST_GROUP))).alias("k"))
        .filter(F.col("k") <= size)
        .select(
            "lang",
            "n",
            F.explode(F.transform(F.sequence(F.lit(1), size - F.col("k") + 1), lambda i: F.substring("item", i, F.col("k")))).alias("item"),
        )
        .groupBy("lang", "item")
        .agg(F.sum("n").alias("n"))
    )
    languages = sorted(sizes)
    model, tables = Model(languages), []
    for counts, keep, index in ((words, bounds.words, model.words), (groups, bounds.groups, model.groups)):
        found = _most_frequent(counts, keep).toPandas()
        first = sum(map(len, tables))
        table = found.pivot_table(index="item", columns="lang", values="n", fill_value=0).reindex(columns=languages, fill_value=0)
        counted = table.to_numpy("float64") + SMOOTHING
        tables.append(np.log(counted / counted.sum(axis=0)))
        index.update({item: first + i for i, item in enumerate(table.index)})
    model.rows = np.vstack(tables).astype("float32")
    return model


class Reader:
    """Scores texts with a model; remembers the words that it has met."""

    def __init__(self, model: Model, cached: int = CACHED_WORDS):
        self.model, self.cached = model, cached
        self.place = dict(model.words)
        self.rows = model.rows

    def _by_groups(self, word: str) -> np.ndarray:
        known = self.model.groups
        for k in range(min(LONGEST_GROUP, len(word)), 0, -1):
            found = [known[g] for i in range(len(word) - k + 1) if (g := word[i : i + k]) in known]
            if found:
                return self.model.rows[found].mean(axis=0)
        return np.zeros(len(self.model.languages), "float32")

    def read(self, texts: list[str]) -> Iterator[tuple[str, float]]:
        """The language of each text and the share of its words that speak for
        it more than for any other."""
        split = [LETTERS.findall(t.lower()) for t in texts]
        new = sorted(set().union(*split).difference(self.place))
        size = len(self.rows)
        if new and self.model.languages:
            self.rows = np.vstack([self.rows, *[self._by_groups(w)[None] for w in new]])
            self.place.update(zip(new, range(size, size + len(new))))
        for words in split:
            # Digits such as a superscript two match the pattern, too.
            if not self.model.languages or not any(c.isalpha() for w in words for c in w):
                yield UNKNOWN, 0.0
                continue
            votes = self.rows[np.fromiter(map(self.place.__getitem__, words), "int64", len(words))]
            best = int(votes.sum(axis=0, dtype="float64").argmax())
            ahead = (votes[:, best] >= votes.max(axis=1)) & (votes[:, best] > votes.min(axis=1))
            yield self.model.languages[best], float(ahead.mean()) if len(self.model.languages) > 1 else 1.0
        if len(self.place) > self.cached:
            for w in new:
                del self.place[w]
            self.rows = self.rows[:size]


def with_language(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Each row of ``docs`` as struct ``_doc`` with ``_lang`` (``lang``, ``score``).

    Only the text is looked at. Null texts and texts without a letter are
    ``und`` with score 0. Equal sums go to the language that sorts first."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("lang string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = Reader(sent.value)
        for batch in batches:
            # Only one block of a batch is held as Python strings at a time.
            found = [x for block in text_blocks(batch) for x in reader.read([t or "" for t in block.to_pylist()])]
            langs, scores = zip(*found) if found else ((), ())
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    packed = docs.select(F.struct("*").alias("_doc"))
    return packed.select("_doc", identify(F.col("_doc")[text].cast("string")).alias("_lang"))


def _least_scores(named: DataFrame, model: Model) -> dict[str, float]:
    right = named.filter(F.col("_lang.lang") == F.col("_doc.lang"))
    medians = right.groupBy("_doc.lang").agg(F.percentile_approx("_lang.score", 0.5).alias("score")).collect()
    chance = 1 / max(len(model.languages), 1)
    return {r["lang"]: (chance + r["score"]) / 2 for r in medians if r["lang"] in model.languages}


def least_scores(labelled: DataFrame, model: Model) -> dict[str, float]:
    """For each language, the score from which on a document counts as clear.

    A text in no known language still has a best one, which leads by chance in
    one of ``n`` words for ``n`` languages. The least score lies halfway between
    that and the median of all labelled documents that the model names rightly."""
    return _least_scores(with_language(labelled, model), model)


def _clear(named: DataFrame, least: dict[str, float]) -> DataFrame:
    needed = F.lit(max(least.values(), default=1.0))
    for lang, score in least.items():
        needed = F.when(F.col("_lang.lang") == lang, score).otherwise(needed)
    return named.filter((F.col("_lang.lang") != UNKNOWN) & (F.col("_lang.score") >= needed)).select("_doc.*")


def keep_identified(docs: DataFrame, model: Model, least: dict[str, float]) -> DataFrame:
    """Rows of ``docs`` whose language is clear: it leads in at least its
    ``least`` share of the words. A language without one takes the highest of
    the others. Columns stay unchanged."""
    return _clear(with_language(docs, model), least)


def keep_clear(docs: DataFrame, model: Model) -> DataFrame:
    """:func:`keep_identified` with the least scores of ``docs`` themselves. Each
    text is read once: the scores are stored before they are compared."""
    named = stored(with_language(docs, model), "languages")
    return _clear(named, _least_scores(named, model))


def document_language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document. Every third document, by checksum of its
    id, is held out from learning, so accuracy can be measured on it."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    named = with_language(docs.select("doc_id", held_out.alias("held_out"), "text"), fit(docs.filter(~held_out)))
    return named.select("_doc.doc_id", "_doc.held_out", F.col("_lang.lang").alias("lang_pred"), F.col("_lang.score").alias("score"))
