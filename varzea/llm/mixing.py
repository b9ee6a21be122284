"""Mixing sources to target weights, measured in words.

Every source gets a share of the mix by its weight, but never more than a few
times its own words. Within a source, whole epochs come first: a target of 1.3
times its words takes every document once, and the remaining 0.3 are drawn.

The draw is weighted sampling without replacement after Efraimidis and
Spirakis: a document with quality weight ``w`` gets the key ``-ln(u) / w``,
where ``u`` is a uniform number made from its id, and documents are taken in
order of their keys until their words fill the budget. The last one is cut to
the words left, so every source meets its target exactly. The same input gives
the same mix.

No source is sorted as a whole. Keys are put in narrow steps of their
logarithm. Whatever the weights, at most one document in 700 can be expected in
a single step, so even a source with a third of all rows is spread over many
tasks. Running sums over the steps, then within each step, give every
document's place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varzea.llm.tables import BLANKS, corpus_table
from varzea.workspace import stored

STEPS_PER_DOUBLING = 256
MIX_SIZE = 1.5
MOST_EPOCHS = 2
SOURCE_WEIGHTS = (5, 2, 1)
BAD_QUALITY_WEIGHT = 0.1


def word_count(text: Column) -> Column:
    """The number of runs of characters other than the ASCII blanks; 0 for null."""
    one_blank = F.translate(text, BLANKS, " " * len(BLANKS))
    pieces = F.split(one_blank, " ", -1)
    return F.coalesce(F.size(F.array_remove(pieces, "")), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame, weights: tuple = SOURCE_WEIGHTS) -> DataFrame:
    """``sources`` with a ``weight``: the given ones in turn, by order of
    ``source`` (null last). Meant for lists of sources, with one row each."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1).cast("double"))


def source_targets(sources: DataFrame, mix_size: float = MIX_SIZE, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``; one row each) with
    the words to take of each in ``target``.

    The mix has ``mix_size`` times all words. Sources share it by weight. One
    that would get more than ``most_epochs`` times its words stops there, and
    the others share the excess by weight, until none is above.

    A source stops if its limit per weight is below the level that the others
    reach. In order of that ratio, each source is tested against the level that
    holds if all before it have stopped."""
    limit = F.col("source_size") * F.lit(float(most_epochs))
    ratio = limit / F.col("weight")
    everywhere = Window.partitionBy()
    before = Window.orderBy(ratio, F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    words = F.least(F.sum("source_size").over(everywhere) * F.lit(float(mix_size)), F.sum(limit).over(everywhere))
    level = (words - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / (
        F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    tested = sources.select("*", limit.alias("limit"), words.alias("words"), (ratio < level).alias("stops"))
    stopped = F.sum(F.when(F.col("stops"), F.col("limit")).otherwise(0.0)).over(everywhere)
    sharing = F.sum(F.when(F.col("stops"), 0.0).otherwise(F.col("weight"))).over(everywhere)
    shared = F.try_divide((F.col("words") - stopped) * F.col("weight"), sharing)
    target = F.when(F.col("stops"), F.col("limit")).otherwise(F.least("limit", shared))
    return tested.select(*sources.columns, target.alias("target"))


def draw_keys(doc_id: Column, weight: Column, seed: int) -> Column:
    """Exponential keys: the smaller, the earlier a document is drawn."""
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return -F.ln(uniform) / weight


def mix_documents(
    documents: DataFrame,
    source_weights: tuple = SOURCE_WEIGHTS,
    mix_size: float = MIX_SIZE,
    most_epochs: float = MOST_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """The words that a mix takes of every document (``doc_id``, ``source``,
    ``size`` in words, ``quality_weight``).

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (of
    the source), ``epochs`` (whole copies) and ``taken`` (words, repeats
    counted): a document is used ``epochs`` times as a whole, then by its first
    ``taken - epochs * size`` words.

    Documents without a source form a source of their own. Without a size, or
    with one below 0, a document is empty. Weights that are null or not above 0
    count as 1. Repeated rows are documents of their own; rows with equal keys
    are ordered by id and size."""
    weight = F.col("quality_weight").cast("double")
    weight = F.when((weight > 0) & (weight < float("inf")), weight).otherwise(1.0)
    sized = stored(
        documents.select(
            "doc_id",
            "source",
            F.greatest(F.coalesce(F.col("size"), F.lit(0)), F.lit(0)).cast("long").alias("size"),
            draw_keys(F.col("doc_id"), weight, seed).alias("key"),
        ).withColumn("step", F.floor(F.log2("key") * STEPS_PER_DOUBLING)),
        "mix-sizes",
    )
    steps = sized.groupBy("source", "step").agg(F.sum("size").alias("words"))
    sources = steps.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(repeating_weights(sources, source_weights), mix_size, most_epochs)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = targets.select("source", "source_size", "target", epochs.alias("epochs"))

    earlier = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    running = steps.select("source", "step", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    drawn = F.round(F.col("target")).cast("long") - F.col("epochs") * F.col("source_size")
    same_source = running["source"].eqNullSafe(targets["source"])
    budgets = running.join(targets, same_source).select(
        running["source"].alias("of"), F.col("step").alias("at"), "source_size", "target", "epochs", (drawn - F.col("before")).alias("left")
    )

    ordered = Window.partitionBy("source", "step").orderBy("key", "doc_id", "size")
    within = F.sum("size").over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("left") - F.col("within")))
    placed = sized.withColumn("within", within)
    return placed.join(budgets, F.col("source").eqNullSafe(F.col("of")) & (F.col("step") == F.col("at"))).select(
        "doc_id", "source", "size", "source_size", "target", "epochs", (F.col("epochs") * F.col("size") + part).alias("taken")
    )


def labelled_weights(documents: DataFrame, labels: DataFrame, bad: float = BAD_QUALITY_WEIGHT) -> DataFrame:
    """``documents`` with a ``quality_weight``: 1 if labelled good, ``bad`` if
    labelled bad, and the mean of all labelled ones where there is no label. A
    document with several labels has the mean of its own."""
    weight = F.when(F.col("quality") == 1, 1.0).when(F.col("quality") == 0, bad)
    own = labels.filter(weight.isNotNull()).groupBy(F.col("doc_id").alias("labelled")).agg(F.avg(weight).alias("own_weight"))
    typical = own.agg(F.avg("own_weight")).scalar()
    weighted = documents.join(own, F.col("doc_id") == F.col("labelled"), "left")
    return weighted.select(*documents.columns, F.coalesce("own_weight", typical, F.lit(1.0)).alias("quality_weight"))


def mixed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document of the ``documents`` table."""
    documents = corpus_table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    weighted = labelled_weights(documents, corpus_table(spark, tables_dir, "labels"))
    return mix_documents(weighted).select("doc_id", "size", "source_size", "target", "taken", "source", "epochs")
