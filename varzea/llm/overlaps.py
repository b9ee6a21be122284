"""Documents that share most of their word shingles, joined exactly.

Two documents link when their sets of 5-word shingles have a Jaccard similarity
of at least 0.75. The join is a T-occurrence search with DivideSkip: a partner
of a document with n shingles must occur in at least T = 0.75 n of the
document's inverted lists. So the T - 1 longest lists cannot produce a partner
alone. Only the short ones are merged; the long ones are probed by binary
search for the candidates that this finds.

On a cluster this takes four steps. None drops or caps anything:

1. **Copies.** Documents with equal sets are reduced to the smallest id.
2. **Short lists.** Each document sends its n - T + 1 rarest shingles and n / 8
   more, which are the heads of its short lists. Partners have more than a few
   heads in common, so a document whose heads hardly occur elsewhere has none
   and is done. Of the others, those that meet in a list form a group. Shingles
   are counted over all documents, in a table of fixed size. Frequent ones come
   last, so a passage that many documents share brings no groups together. The
   counts only order shingles: those that share a place in the table change the
   work, not the result.
3. **Groups.** The heads alone bound how much two documents can share, which
   takes groups apart where documents have a passage in common but no more.
   Texts are sent to what remains, and each group is searched on its own. A group
   too large for one task is searched in slices, each with the same few members of
   the group. Through those, near copies by the thousand become one component. Any
   document left outside it is then searched against all of its group.
4. **Components** of all links, then back to the copies.

Tables of ids are joined by merging (``hint("merge")``). Ids compress so well that
Spark would take large ones for small and gather them on the driver.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varzea.llm.components import connected_components
from varzea.llm.shingles import shingle_sets, text_blocks
from varzea.llm.tables import corpus_table
from varzea.workspace import stored

PERCENT = 75
GROUP_DOCUMENTS = 1_000
PART_DOCUMENTS = 500  # of a larger group, in one task
SHARED_MEMBERS = 32
PROBED = 8  # candidates that long lists are probed for
MARK_ROWS = 1 << 17  # rows of 64 marks each that are sent ahead of a join, at any corpus size
SPARE = 8  # one shingle in so many is sent beyond what a single common one needs
FREQUENT = 8  # documents beyond the usual count of a slot that make it frequent
SLOTS = 1 << 23  # size of the table of counts, at any corpus size
SLICES = 64  # parts of that table, added up on their own


def least_overlap(n: int) -> int:
    """Shingles that a partner of a set of ``n`` has in common with it at least."""
    return -(-PERCENT * n // 100)


def n_heads(n: int) -> int:
    """Shingles that a set of ``n`` sends. All but n - T of them occur in any
    partner, and are among the partner's heads unless those end earlier. So
    partners of n and m shingles share 1 + min(n, m) / SPARE heads or more."""
    return n - least_overlap(n) + 1 + n // SPARE if n else 0


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per slot of the shingle table, as compressed slices of it."""
    table = np.zeros(SLOTS, "uint32")
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            np.add.at(table, np.concatenate(shingle_sets(block)) % SLOTS, 1)
    for i, part in enumerate(table.reshape(SLICES, -1)):
        if part.any():
            kind = np.min_scalar_type(part.max())
            packed = zlib.compress(part.astype(kind).tobytes(), 1)
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([kind.str]), pa.array([packed])], ["slice", "kind", "counts"])


def _frequent_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the slices of all tasks and marks the slots with high counts."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for i, kind, counts in zip(*(c.to_pylist() for c in batch.columns)):
            part = np.frombuffer(zlib.decompress(counts), kind)
            sums[i] = sums.get(i, 0) + part.astype("int64")
    for i, total in sums.items():
        # Shingles fall into slots by chance, so counts spread by the root of
        # their median. What stands out from that is a frequent shingle.
        usual = np.median(total)
        bits = np.packbits(total >= usual + 4 * np.sqrt(usual) + FREQUENT).tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([bits])], ["slice", "bits"])


def frequent_slots(docs: DataFrame) -> np.ndarray:
    """One bit per slot, set for shingles found in many of the documents. The
    caller receives these bits alone, 1 MB for any corpus."""
    counts = docs.select("text").mapInArrow(_slot_counts, "slice int, kind string, counts binary")
    found = counts.repartition(SLICES, "slice").mapInArrow(_frequent_slices, "slice int, bits binary").collect()
    bits = np.zeros((SLICES, SLOTS // SLICES // 8), "uint8")
    for row in found:
        bits[row["slice"]] = np.frombuffer(row["bits"], "uint8")
    return bits.reshape(-1)


def rare_first(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    often = frequent[shingles % SLOTS].astype(bool)
    return np.concatenate([shingles[~often], shingles[often]])


def short_lists(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Per document: its set's size, two checksums that name the set, and the
    shingles whose lists are merged."""
    sent = docs.sparkSession.sparkContext.broadcast(frequent)

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(sent.value)
        for batch in batches:
            done = 0
            for block in text_blocks(batch.column(1)):
                sets = shingle_sets(block)
                merged = [rare_first(s, bits)[: n_heads(len(s))] for s in sets]
                # The upper half of each hash will do: a clash only adds a
                # candidate. The last bit tells frequent shingles.
                whole = np.concatenate(merged)
                flat = ((whole >> 32) & ~1 | bits[whole % SLOTS]).astype("int32")
                sums = [(int(s.sum()), int(np.bitwise_xor.reduce(s * s + (s >> 7)))) if len(s) else (0, 0) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(done, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([x for x, _ in sums], pa.int64()),
                        pa.array([x for _, x in sums], pa.int64()),
                        pa.ListArray.from_arrays(
                            pa.array(np.concatenate([[0], np.cumsum([len(m) for m in merged])]).astype("int32")), pa.array(flat)
                        ),
                    ],
                    ["doc_id", "n", "sum", "mix", "heads"],
                )
                done += len(sets)

    return docs.select("doc_id", "text").mapInArrow(heads, "doc_id bigint, n bigint, sum bigint, mix bigint, heads array<int>")


class Lists:
    """Inverted lists over some sets of a group, and the DivideSkip search."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.sizes = np.array([len(s) for s in sets])
        self.lists: dict[int, array] = {}

    def add(self, i: int) -> None:
        for shingle in self.sets[i].tolist():
            self.lists.setdefault(shingle, array("i")).append(i)

    def partners(self, i: int) -> list[int]:
        """Indexed sets that link with set ``i``.

        A partner is in ``least`` lists or more. The longest lists, half as many,
        are set apart. The others are merged, and must hold a candidate as often as
        those set apart could not; only then are the long ones probed for it. If
        many candidates are left, merging the long lists as well is quicker."""
        n = len(self.sets[i])
        least = least_overlap(n)
        found = sorted((x for s in self.sets[i].tolist() if (x := self.lists.get(s))), key=len)
        if len(found) < max(least, 1):
            return []
        found = [np.frombuffer(x, "int32") for x in found]
        short = len(found) - least // 2
        shared = np.bincount(np.concatenate(found[:short]), minlength=len(self.sets))
        candidates = np.flatnonzero(shared >= least - least // 2)
        candidates = candidates[candidates != i]
        if not len(candidates):
            return []
        if len(candidates) > PROBED:
            shared = (shared + np.bincount(np.concatenate(found[short:]), minlength=len(self.sets)))[candidates]
        else:
            shared = shared[candidates]
            for long in found[short:]:
                at = np.searchsorted(long, candidates)
                at[at == len(long)] = 0
                shared += long[at] == candidates
        return candidates[100 * shared >= PERCENT * (n + self.sizes[candidates] - shared)].tolist()


def group_links(sets: list[np.ndarray]) -> list[int]:
    """For each set the first one of its component within the group.

    First every set looks for a leader, a set that linked with no leader before
    it. Large groups of near copies end here. Then every set looks for partners
    among all that are outside the largest component, which covers each pair
    from different components."""
    root = list(range(len(sets)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def join(i: int, j: int) -> None:
        i, j = top(i), top(j)
        root[max(i, j)] = min(i, j)

    leaders = Lists(sets)
    for i in range(len(sets)):
        partners = leaders.partners(i)
        for j in partners:
            join(i, j)
        if not partners:
            leaders.add(i)
    tops = np.array([top(i) for i in range(len(sets))])
    if 1 < len(set(tops)) < len(sets):
        largest = np.bincount(tops).argmax()
        others = Lists(sets)
        for i in np.flatnonzero(tops != largest):
            others.add(int(i))
        for i in range(len(sets)):
            for j in others.partners(i):
                join(i, j)
    return [top(i) for i in range(len(sets))]


def possible_classes(sizes: np.ndarray, heads: list[np.ndarray]) -> np.ndarray:
    """For each document of a group the first one that it could be linked with,
    directly or through others, judging by sizes and heads.

    Heads are the first shingles in an order common to all. Up to where the
    shorter heads of a pair end, both are known, so what they share is counted.
    Beyond, they share at most what is left of either. Different shingles may come
    as equal heads, which only raises the bound."""
    owner = np.repeat(np.arange(len(heads)), [len(h) for h in heads])
    _, column, often = np.unique(np.concatenate(heads), return_inverse=True, return_counts=True)
    several = often[column] > 1
    owner, column = owner[several], np.unique(column[several], return_inverse=True)[1]
    shared = np.zeros((len(heads), len(heads)), "float32")
    for at in range(0, int(column.max(initial=-1)) + 1, 4096):
        here = (column >= at) & (column < at + 4096)
        counts = np.zeros((len(heads), min(4096, int(column.max()) + 1 - at)), "float32")
        np.add.at(counts, (owner[here], column[here] - at), 1)
        shared += counts @ counts.T
    ranks = [np.sort(np.where(h & 1, 2**32, 0) + h) for h in heads]
    last = np.array([r[-1] for r in ranks])
    seen = np.array([np.searchsorted(r, last) for r in ranks])  # heads of a row before the last head of a column
    np.fill_diagonal(seen, [len(h) for h in heads])
    left = sizes[:, None] - np.where(last[:, None] < last, np.diag(seen)[:, None], seen)
    overlap = -(-PERCENT * (sizes[:, None] + sizes) // (100 + PERCENT))
    possible = (shared >= np.maximum(overlap - np.minimum(left, left.T), 1)) & (overlap <= np.minimum(sizes[:, None], sizes))
    np.fill_diagonal(possible, True)
    first, before = np.arange(len(heads)), None
    while before is None or (first != before).any():
        before = first
        first = np.minimum(first, np.where(possible, first, len(heads)).min(axis=1))
    return first


def _split_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of (``slot``, ``id``, ``n``, ``heads``) rows, sorted, taken apart:
    each document that could link, with the first one of its class as ``low``."""
    held: pa.Table | None = None

    def split(rows: pa.Table) -> pa.RecordBatch:
        ids, sizes = rows["id"].to_numpy(), rows["n"].to_numpy()
        column = rows["heads"].combine_chunks()
        values, ends = column.values.to_numpy(), column.offsets.to_numpy()
        heads = [values[a:b] for a, b in zip(ends, ends[1:])]
        slot = rows["slot"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(slot)) + 1).tolist(), len(slot)]
        out = []
        for a, b in zip(cuts, cuts[1:]):
            first = possible_classes(sizes[a:b], heads[a:b])
            kept = np.bincount(first, minlength=b - a)[first] > 1
            out.append(np.stack([slot[a:b], ids[a:b][first], ids[a:b]])[:, kept])
        return pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(out, axis=1)], ["slot", "low", "id"])

    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held else rows
            last = int(np.searchsorted(rows["slot"].to_numpy(), rows["slot"][-1].as_py()))
            if last:
                yield split(rows.slice(0, last).combine_chunks())
            held = rows.slice(last)
    if held:
        yield split(held.combine_chunks())


def _by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[int], list[np.ndarray]]]:
    """Groups of (``slot``, ``id``, ``text``) rows that come sorted by slot."""
    slot, ids, sets = None, [], []
    for batch in batches:
        slots, members = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        done = 0
        for block in text_blocks(batch.column(2)):
            for shingles in shingle_sets(block):
                if slots[done] != slot:
                    if ids:
                        yield slot, ids, sets
                    slot, ids, sets = slots[done], [], []
                ids.append(members[done])
                sets.append(shingles)
                done += 1
    if ids:
        yield slot, ids, sets


def _search_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, ids, sets in _by_group(batches):
        first = group_links(sets)
        pairs = [(ids[i], ids[f]) for i, f in enumerate(first) if i != f]
        a, b = zip(*pairs) if pairs else ([], [])
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _chosen(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Inner join of ``rows`` with a few of their ``ids``, by ``id``.

    Both sides are shuffled, so nobody holds all ids. To leave most other rows out
    of that, each id first sets one of 8 million marks. These alone are broadcast.
    Ids may share a mark, which lets a row through to the join in vain."""
    place, bit = f"shiftrightunsigned(xxhash64(id), 6) % {MARK_ROWS}", "cast(xxhash64(id) & 63 AS int)"
    marks = ids.groupBy(F.expr(place).alias("_place")).agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("_marks"))
    marked = rows.withColumn("_place", F.expr(place)).join(F.broadcast(marks), "_place").filter(f"getbit(_marks, {bit}) = 1")
    return marked.drop("_place", "_marks").join(ids.hint("merge"), "id")


def _tasks(df: DataFrame) -> int:
    """The usual number of tasks. Stated as a number, it keeps Spark from merging
    small partitions: slots are small, but searching them takes long."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _with_texts(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows of ``members`` (``slot``, ``id``) with texts, each slot in one
    partition, ascending by id."""
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    tasks = _tasks(docs)
    return _chosen(texts, members).select("slot", "id", "text").repartition(tasks, "slot").sortWithinPartitions("slot", "id")


def _apart(slots: DataFrame, sets: DataFrame) -> DataFrame:
    """Classes (``slot``, ``low``, ``id``) of documents that could link within each
    slot (``slot``, ``id``), judged by the upper half of their heads."""
    half = F.expr("transform(heads, h -> cast((shiftright(h, 16) & -2) | (h & 1) AS smallint))")
    with_heads = _chosen(sets.withColumn("heads", half), stored(slots, "slots")).select("slot", "id", "n", "heads")
    tasks = _tasks(sets)
    return with_heads.repartition(tasks, "slot").sortWithinPartitions("slot", "id").mapInArrow(_split_groups, "slot bigint, low bigint, id bigint")


def _parts(column: str) -> Column:
    """How many tasks share ``column`` documents of a large group."""
    return F.ceil(F.col(column) / PART_DOCUMENTS)


def _part(parts: Column) -> Column:
    return F.pmod(F.xxhash64("id"), parts)


def _linked_in_slices(large: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) within slices of large groups (``low``, ``id``).

    Each document is searched once, in one of its groups. The ``SHARED_MEMBERS``
    documents of least checksum are in every slice of a group."""
    once = stored(large.groupBy("id").agg(F.min("low").alias("low")), "once")
    sizes = _sizes(once).withColumn("parts", _parts("size"))
    place = F.row_number().over(Window.partitionBy("low").orderBy(F.xxhash64("id"), "id"))
    shared = once.withColumn("place", place).filter(F.col("place") <= SHARED_MEMBERS).join(sizes, "low")
    everywhere = shared.select("low", "id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    own = once.join(sizes, "low").select("low", "id", _part(F.col("parts")).alias("part"))
    slots = own.unionByName(everywhere).select(F.xxhash64("low", "part").alias("slot"), "id").distinct()
    return _links(_apart(slots, sets).select(F.xxhash64("slot", "low").alias("slot"), "id"), docs)


def _linked_with_others(large: DataFrame, components: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between the largest known component of each large group and the
    documents outside it, and among those.

    ``components`` are those of the links so far. Blocks of outside documents meet slices of the
    whole group, so every pair with one of them is searched."""
    known = large.join(components.hint("merge"), "id", "left").withColumn("known", F.coalesce("component", "id"))
    known = stored(known.select("low", "id", "known"), "known")
    counts = known.groupBy("low", "known").agg(F.count("*").alias("n"))
    groups = counts.groupBy("low").agg(F.max(F.struct("n", "known")).alias("main"), F.sum("n").alias("size"))
    groups = groups.withColumn("outside", F.col("size") - F.col("main.n")).filter("outside > 0")
    groups = groups.select("low", F.col("main.known").alias("main"), _parts("size").alias("slices"), _parts("outside").alias("blocks"))
    placed = known.join(groups.hint("merge"), "low")

    def numbers(count: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)

    inside = placed.select("low", "id", _part(F.col("slices")).alias("slice"), F.explode(numbers("blocks")).alias("block"))
    outside = placed.filter("known != main").select("low", "id", F.explode(numbers("slices")).alias("slice"), _part(F.col("blocks")).alias("block"))
    slots = inside.unionByName(outside).select(F.xxhash64("low", "slice", "block").alias("slot"), "id").distinct()
    return _links(_apart(slots, sets).select(F.xxhash64("slot", "low").alias("slot"), "id"), docs)


def _links(slots: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join what links within each slot."""
    return stored(_with_texts(stored(slots, "slots"), docs).mapInArrow(_search_groups, "a bigint, b bigint"), "links")


def _sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("low").agg(F.count("*").alias("size")).hint("merge")


def _meeting(sets: DataFrame) -> DataFrame:
    """Groups (``low``, ``id``) of sets that could link; ``low`` is a group's
    smallest id. Sets that link are together in one group at least."""
    heads = sets.select("id", F.explode("heads").alias("head"))
    # Running along a list in order of id, the first id names its group. No
    # list is held in memory, however long.
    along = Window.partitionBy("head").orderBy("id")
    first = F.first("id").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    met = heads.select("id", first.alias("low"), F.lead("id").over(along).alias("next")).filter("id != low OR next IS NOT NULL")
    met = met.groupBy("low", "id").agg(F.count("*").alias("common"))
    # The smallest partner of a set has T shingles, which tells how many heads they
    # share at least. Of the groups that hold them, the last by name is one where
    # this group and those before it have as many heads of either set. So the first
    # groups of a set, up to that number, can be left out.
    so_far = F.sum("common").over(Window.partitionBy("id").orderBy("low"))
    enough = F.expr(f"so_far > ({PERCENT} * n + 99) div 100 div {SPARE}")
    open_ = met.withColumn("so_far", so_far).join(sets.select("id", "n"), "id").filter(enough).select("low", "id")
    open_ = stored(open_, "met")
    named = open_.groupBy("low").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    return open_.join(named.hint("merge"), "low").select(F.col("first").alias("low"), "id").distinct()


def similar_documents(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``component_id``) for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, itself
    included. Null and empty texts have no shingles and link with nothing. Rows
    that repeat an id with equal text come back as often as they were; a null
    id links with nothing and stays null. Other columns are ignored."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    keyed = stored(short_lists(docs, frequent_slots(docs)), "short-lists")
    name = ["n", "sum", "mix"]
    filled = keyed.filter("n > 0 AND doc_id IS NOT NULL")
    sets = filled.groupBy(*name).agg(F.min("doc_id").alias("id"), F.first("heads").alias("heads"))
    sets = stored(sets, "sets")
    members = stored(_meeting(sets), "groups")
    sized = members.join(_sizes(members), "low")
    fitting = sized.filter(F.col("size") <= GROUP_DOCUMENTS).select(F.col("low").alias("slot"), "id")
    # A family that meets in several groups has the same first document in all.
    classes = _apart(fitting, sets).select(F.col("low").alias("slot"), "id").distinct()
    found = _links(classes, docs)

    large = stored(sized.filter(F.col("size") > GROUP_DOCUMENTS).select("low", "id"), "large")
    if not large.isEmpty():
        found = found.unionByName(_linked_in_slices(large, sets, docs))
    components = connected_components(found)
    if not large.isEmpty():
        others = _linked_with_others(large, components, sets, docs)
        if not others.isEmpty():
            known = components.select(F.col("id").alias("a"), F.col("component").alias("b"))
            components = connected_components(known.unionByName(others))
    named = sets.select(*name, "id").join(components.hint("merge"), "id", "left").select(*name, F.coalesce("component", "id").alias("component_id"))
    return keyed.select("doc_id", *name).join(named, name, "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def similar_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the component of near duplicates it belongs to."""
    return similar_documents(corpus_table(spark, tables_dir, "documents"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: of every component the smallest id
    stays, once, with its columns unchanged. Documents without text or id link
    with nothing and stay."""
    found = similar_documents(docs)
    extra = found.filter("doc_id != component_id").select(F.col("doc_id").alias("_extra")).distinct().hint("merge")
    packed = docs.select(F.struct("*").alias("_doc"), F.col("doc_id").alias("_id"), F.col("text").alias("_text"))
    left = packed.join(extra, F.col("_id") == F.col("_extra"), "left_anti")
    repeat = F.row_number().over(Window.partitionBy("_id").orderBy("_text"))
    return left.withColumn("_repeat", repeat).filter("_repeat = 1 OR _id IS NULL").select("_doc.*")
