"""Spelling variants: words one edit apart, grouped under their usual form.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. Near words are found exactly, by numbers alone:

* The words in order form a trie, in which each node is a common beginning. The
  reversed words form another, of common endings. The nodes of both are numbered.
* A word cut at a place is a pair of two numbers, its beginning and its ending.
  Skipping the letter at that place gives a pair as well.
* Words with the same skipped pair differ by that letter alone. A word whose cut
  equals the skipped pair of another lacks that letter.

So the pairs are the keys of a single grouping. The members of a group differ by
one letter, so there are at most as many as the alphabet has, however large the
vocabulary. Only places with neighbours are listed: a beginning or an ending that
belongs to one word alone can't meet another.

Skipping any letter in a run of equal ones (``ss``) gives the same shorter word.
Only the last of them counts as missing there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varzea.workspace import stored

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_LETTERS = 7
MIN_COUNT = 2
USUAL_RATIO = 10

# Words with the same first letters are numbered by one task. Beginnings up to
# that length are numbered by their letters, so all tasks agree on them.
DEALT_LETTERS = 3
LETTER_BITS = 21
TASK_BITS = 40

NUMBERED = "word string, n bigint, beginnings array<bigint>"
PAIRS = "beginning bigint, ending bigint, word string, n bigint, skipped boolean, missing boolean"


def long_runs(text: Column, letters: int = MIN_LETTERS) -> Column:
    """The runs of at least ``letters`` Latin letters in a text, with A to Z in
    lower case. Letters with accents stay as they are."""
    runs = F.regexp_extract_all(text, F.lit(f"[A-Za-zÀ-ÿ]{{{letters},}}"), F.lit(0))
    return F.transform(runs, lambda run: F.translate(run, CAPITALS, CAPITALS.lower()))


def _common(a: str, b: str) -> int:
    """How many first letters two words share."""
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def _short_number(beginning: str) -> int:
    """The number of a short beginning, made of its letters; never above 0."""
    number = 0
    for letter in beginning:
        number = number << LETTER_BITS | ord(letter) + 1
    return -number


class Trie:
    """Numbers of the nodes along each word, for words that come in order."""

    def __init__(self, task: int):
        self.next = (task << TASK_BITS) + 1
        self.word, self.path = "", [0]

    def nodes(self, word: str) -> tuple[list[int], int]:
        """The numbers of all beginnings of ``word``, from the empty one on, and
        how many letters it shares with the word before."""
        common = _common(self.word, word)
        path = self.path[: common + 1]
        for length in range(common + 1, len(word) + 1):
            if length <= DEALT_LETTERS:
                path.append(_short_number(word[:length]))
            else:
                path.append(self.next)
                self.next += 1
        self.word, self.path = word, path
        return path, common


def _shared_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows of sorted words (in the first column) as lists, each row followed by
    the numbers of those beginnings that other words may share."""
    trie = Trie(TaskContext.get().partitionId())
    held = None
    for batch in batches:
        done = []
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            path, common = trie.nodes(row[0])
            if held:
                before, nodes, shared = held
                done.append((*before, nodes[: max(shared, common, DEALT_LETTERS) + 1]))
            held = row, path, common
        yield done
    if held:
        before, nodes, shared = held
        yield [(*before, nodes[: max(shared, DEALT_LETTERS) + 1])]


def _in_order(words: DataFrame, key: Column) -> DataFrame:
    """Words in order of ``key`` (first column), those with equal first letters in
    one task."""
    keyed = words.select(key.alias("key"), *words.columns)
    return keyed.repartitionByRange(F.substring("key", 1, DEALT_LETTERS)).sortWithinPartitions("key")


def word_pairs(words: DataFrame) -> DataFrame:
    """The pairs of numbers of distinct ``words`` (``word``, ``n``) at all places
    where another word may meet them."""

    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _shared_nodes(batches):
            columns = [list(c) for c in zip(*rows)] or [[]] * 4
            arrays = [pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["word", "n", "beginnings"])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _shared_nodes(batches):
            found = []
            for _, word, n, starts, ends in rows:
                last = len(word)
                # Places whose beginning and ending are both listed.
                for at in range(max(0, last - len(ends)), min(len(starts), last + 1)):
                    if at < last:
                        missing = at + 1 == last or word[at] != word[at + 1]
                        found.append((starts[at], ends[last - at - 1], word, n, True, missing))
                    if last - at < len(ends):
                        found.append((starts[at], ends[last - at], word, n, False, False))
            columns = [list(c) for c in zip(*found)] or [[]] * 6
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.bool_(), pa.bool_()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["beginning", "ending", "word", "n", "skipped", "missing"]
            )

    numbered = _in_order(words.select("word", "n"), F.col("word")).mapInArrow(beginnings, NUMBERED)
    return _in_order(numbered, F.reverse("word")).mapInArrow(pairs, PAIRS)


def near_words(words: DataFrame) -> DataFrame:
    """For every word with near ones: their number ``n_near``, and the most
    frequent of them (ties: the first in code-point order) with its count, as
    ``best`` and ``best_n``. Takes distinct words (``word``, ``n``)."""
    # As sort keys, counts are negative: the most frequent word comes first.
    member = F.struct((-F.col("n")).alias("rank"), "word", "missing")
    groups = (
        word_pairs(words)
        .groupBy("beginning", "ending")
        .agg(
            F.array_sort(F.collect_list(F.when(F.col("skipped"), member))).alias("members"),
            F.min(F.when(~F.col("skipped"), F.struct((-F.col("n")).alias("rank"), "word"))).alias("shorter"),
        )
        .filter(F.size("members") + F.col("shorter").isNotNull().cast("int") > 1)
    )
    longer = F.filter("members", lambda m: m["missing"])

    def key(m: Column) -> Column:
        return F.struct(m["rank"].alias("rank"), m["word"].alias("word"))

    def near_member(m: Column) -> Column:
        others = F.size("members") - 1
        first = F.element_at("members", 1)
        other = F.when(others > 0, key(F.when(first["word"] != m["word"], first).otherwise(F.get("members", F.lit(1)))))
        shorter = F.when(m["missing"], F.col("shorter"))
        return F.struct(
            m["word"].alias("word"),
            (others + shorter.isNotNull().cast("int")).alias("near"),
            F.array_min(F.array_compact(F.array(other, shorter))).alias("best"),
        )

    near_shorter = F.struct(F.col("shorter.word").alias("word"), F.size(longer).alias("near"), key(F.get(longer, F.lit(0))).alias("best"))
    found = F.concat(F.transform("members", near_member), F.when(F.col("shorter").isNotNull(), F.array(near_shorter)).otherwise(F.array()))
    return (
        groups.select(F.explode(found).alias("f"))
        .select("f.*")
        .filter("near > 0")
        .groupBy("word")
        .agg(F.sum("near").alias("n_near"), F.min("best").alias("b"))
        .select("word", "n_near", F.col("b.word").alias("best"), (-F.col("b.rank")).alias("best_n"))
    )


def spelling_variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = USUAL_RATIO) -> DataFrame:
    """Groups variants under their usual form. ``words`` has one row per
    occurrence, in ``word``.

    Returns every distinct word with at least ``min_letters`` letters and
    ``min_count`` occurrences: its count ``n``, the number of near words
    ``n_near``, and as ``form`` its most frequent near word (ties: the first in
    code-point order) if that is at least ``ratio`` times as frequent, with its
    count ``form_n``; else null. ``root`` is the last word on the way from form to
    form, or the word itself. Null words are left out."""
    if ratio < 2:
        raise ValueError("a usual form must be at least twice as frequent, or forms could lead in a circle")
    counted = words.groupBy("word").agg(F.count("*").alias("n")).filter((F.length("word") >= min_letters) & (F.col("n") >= min_count))
    counted = stored(counted, "spelling-counts")
    found = near_words(counted).withColumnRenamed("word", "of")
    usual = F.col("best_n") >= ratio * F.col("n")
    variants = stored(
        counted.join(found, F.col("word") == F.col("of"), "left").select(
            "word", F.when(usual, F.col("best")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best_n")).alias("form_n"),
        ),
        "spelling-variants",
    )
    # Each step multiplies the count by ``ratio`` at least, which limits the steps.
    most = variants.agg(F.max("form_n")).first()[0]
    steps = int(math.log(most / min_count, ratio) + 1e-9) if most else 0
    links = variants.filter("form IS NOT NULL").select("word", "form")
    roots = links.select(F.col("word").alias("variant"), F.col("form").alias("root"))
    for _ in range(steps - 1):
        roots = roots.join(links, F.col("root") == F.col("word"), "left").select("variant", F.coalesce("form", "root").alias("root"))
    rooted = variants.join(roots, F.col("word") == F.col("variant"), "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
