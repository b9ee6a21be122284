"""Quality rules whose cutoffs come with a guarantee on good documents.

Every document gets a handful of measures (symbols, repeated lines, repeated
phrases, capitals, word length). A rule rejects a document whose measure lies
above a cutoff. Cutoffs are not guessed: documents labelled good serve as a
holdout, and a cutoff is used only if an exact binomial test shows that it
rejects at most a stated share of the good documents of its stratum.

How a cutoff is chosen, for each stratum (by default: language) and rule:

* The candidates are a fixed list, from lenient to strict.
* With ``k`` of ``n`` good documents above the candidate, it passes when
  ``P(Binomial(n, share) <= k)`` is at most the error level. This is the same
  as an upper Clopper-Pearson limit of at most ``share``.
* Candidates are tested in order until the first failure (fixed-sequence
  testing), so trying many of them costs no error level. Across rules and
  strata the level is divided (Bonferroni).
* Strata with too few labelled documents for any cutoff are pooled. The cutoffs
  certified on the pool hold for them, and for strata without labels. If the
  pool is too small as well, the smallest of the other strata join it.

All of it runs as built-in functions: two passes over the text, one to count
the labelled documents and one to judge all of them. Nothing but the counts is
shuffled, so neither a dominant language nor repeated rows matter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varzea.llm.tables import BLANKS, blank_separated_words, corpus_table

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Measure, then its candidate cutoffs from lenient to strict. A document is
# rejected when its measure is above the cutoff.
CANDIDATES = {
    "symbols_per_word": [1.5, 1.0, 0.7, 0.5, 0.35, 0.25, 0.15, 0.1],
    "repeated_line_share": [0.8, 0.6, 0.5, 0.4, 0.3, 0.2],
    "capital_share": [0.9, 0.7, 0.5, 0.4, 0.3, 0.2],
    "mean_word_length": [40.0, 30.0, 25.0, 20.0, 17.0, 15.0],
}


@dataclass(frozen=True)
class Risk:
    """``share``: most of the good documents of a stratum that all rules
    together may reject; ``error``: the chance that any guarantee fails;
    ``strata``: strata that can have cutoffs of their own, those with most
    labels first."""

    share: float = 0.02
    error: float = 0.05
    strata: int = 1000


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def surface_counts(text: Column) -> dict[str, Column]:
    """Counts that need no look at word order. A null text counts as empty."""
    raw = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(raw, "\n"), lambda x: F.ltrim(x, F.lit(BLANKS)) != "")
    return {
        "n_words": F.regexp_count(raw, F.lit(f"[^{BLANKS}]+")).cast("long"),
        "word_chars": F.length(F.regexp_replace(raw, f"[{BLANKS}]+", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(raw, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_capitals": F.length(F.regexp_replace(raw, r"[^\p{Lu}]+", "")).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
    }


def rule_measures(counts: Column) -> dict[str, Column]:
    """The measures that have cutoffs, from a struct of surface counts."""
    return {
        "symbols_per_word": _ratio(counts["n_symbols"], counts["n_words"]),
        "repeated_line_share": _ratio(counts["n_dup_lines"], counts["n_lines"]),
        "capital_share": _ratio(counts["n_capitals"], counts["word_chars"]),
        "mean_word_length": _ratio(counts["word_chars"], counts["n_words"]),
    }


def with_repeated_words(packed: DataFrame, text: Column, width: int = WINDOW) -> DataFrame:
    """``packed`` with ``_repeated``: how many words stand in a window of eight
    words that occurs more than once in the text.

    Windows are compared by 64-bit hash, built up from pairs and fours."""

    def joined(column: str, step: int) -> Column:
        return F.transform(column, lambda h, i: F.xxhash64(h, F.get(F.col(column), i + step)))

    def whole(column: str, words: int) -> Column:
        return F.slice(column, 1, F.greatest(F.size(column) - words + 1, F.lit(0)))

    kept = packed.columns
    pairs = packed.select(*kept, blank_separated_words(text).alias("_words")).select(*kept, joined("_words", 1).alias("_pairs"))
    fours = pairs.select(*kept, joined("_pairs", 2).alias("_fours"))
    # A text that repeats no four words repeats no eight: most stop here.
    repeats = F.size(F.array_distinct(whole("_fours", 4))) < F.size(whole("_fours", 4))
    eights = fours.select(*kept, F.when(repeats, joined("_fours", 4)).alias("_eights"))
    # Sorted by hash, equal windows are neighbours.
    by_hash = F.sort_array(F.transform(whole("_eights", width), lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = eights.select(*kept, by_hash.alias("_ordered"))

    def equal_to(p: Column, at: Column) -> Column:
        return F.coalesce(p["h"] == F.get(F.col("_ordered"), at)["h"], F.lit(False))

    marked = F.transform("_ordered", lambda p, k: F.when(equal_to(p, k + 1) | equal_to(p, k - 1), p["i"]))
    started = ordered.select(*kept, F.sort_array(F.filter(marked, lambda i: i.isNotNull())).alias("_starts"))
    # A repeated window covers its words up to the start of the next one.
    covered = F.aggregate(
        F.transform("_starts", lambda s, k: F.least(F.lit(width), F.coalesce(F.get("_starts", k + 1) - s, F.lit(width)))),
        F.lit(0).cast("long"),
        lambda total, x: total + x,
    )
    return started.select(*kept, F.coalesce(covered, F.lit(0).cast("long")).alias("_repeated"))


def _lower_tail(k: Column, n: Column, share: Column) -> Column:
    """P(Binomial(n, share) <= k); 1 where k reaches the mean, so the sum stays
    short. Terms are built in logarithms, each from the one before."""
    first = n * F.log(1 - share)
    odds = F.log(share / (1 - share))
    summed = F.aggregate(
        F.sequence(F.lit(0).cast("long"), k),
        F.struct(first.alias("term"), F.lit(0.0).alias("total")),
        lambda acc, i: F.struct(
            (acc["term"] + F.when(i < n, F.log((n - i) / (i + 1))).otherwise(F.lit(0.0)) + odds).alias("term"),
            (acc["total"] + F.exp(acc["term"])).alias("total"),
        ),
    )
    return F.when(k < n * share, summed["total"]).otherwise(F.lit(1.0))


def certified_cutoffs(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: Risk = Risk()) -> DataFrame:
    """One row per stratum (``_stratum``) with the strictest certified cutoff of
    each rule, null where none passed, and one row for the pool.

    ``_scope`` is ``own`` for strata with enough labels, ``few`` for those that
    the pool's cutoffs judge, and ``pool``.

    ``labels`` has ``doc_id`` and ``quality`` (1: good). A document labelled
    both ways counts as not good."""
    good = labels.groupBy(F.col("doc_id").alias("_labelled")).agg(F.min("quality").alias("_quality")).filter("_quality = 1")
    counted = docs.select(
        F.col("doc_id").alias("_id"),
        F.col(stratum).alias("_stratum"),
        F.struct(*[v.alias(k) for k, v in surface_counts(F.col("text")).items()]).alias("_counts"),
    )
    measured = counted.select(
        "_id", "_stratum", F.struct(*[v.alias(k) for k, v in rule_measures(F.col("_counts")).items()]).alias("_measures")
    )
    holdout = measured.join(good, F.col("_id") == F.col("_labelled"))
    above = [
        F.array(*[F.count_if(F.col("_measures")[rule] > c) for c in cutoffs]).alias(rule) for rule, cutoffs in CANDIDATES.items()
    ]
    # The row of all strata together comes first, then the largest ones.
    counts = holdout.rollup("_stratum").agg(F.grouping("_stratum").alias("_all"), F.count("*").alias("_n"), *above)
    order = [F.desc("_all"), F.desc("_n"), F.asc_nulls_first("_stratum")]
    counts = counts.orderBy(*order).limit(risk.strata + 1)
    everything = Window.partitionBy(F.lit(0))
    so_far = everything.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def left(count: Column) -> Column:
        """What remains of all documents without the strata up to this one."""
        return F.sum(F.when(F.col("_all") == 1, count).otherwise(-count)).over(so_far)

    share = F.lit(risk.share / len(CANDIDATES))

    def enough(n: Column, parts: Column) -> Column:
        """Whether a cutoff above all ``n`` documents passes at its level."""
        return n * F.log(1 - share) <= F.log(F.lit(risk.error / len(CANDIDATES)) / parts)

    rests = F.struct(left(F.col("_n")).alias("_n"), *[F.array(*[left(F.get(r, F.lit(i))) for i in range(len(c))]).alias(r) for r, c in CANDIDATES.items()])
    ranked = counts.withColumn("_rank", F.row_number().over(everything.orderBy(*order)) - 1).withColumn("_rest", rests)
    # Only the numbers of documents decide who is pooled, never their measures.
    split = ranked.withColumn("_own", (F.col("_all") == 0) & enough(F.col("_n"), F.col("_rank") + 1))
    split = split.withColumn("_parts", F.count_if("_own").over(everything) + 1)
    fits = (F.col("_rank") < F.col("_parts")) & ((F.col("_rank") == 0) | enough(F.col("_rest._n"), F.col("_parts")))
    pool = F.max_by("_rest", F.when(fits, F.col("_rank"))).over(everything)
    tested = split.withColumn("_pool", pool).select(
        "_stratum",
        F.when(F.col("_all") == 1, "pool").when(F.col("_own"), "own").otherwise("few").alias("_scope"),
        (F.lit(risk.error / len(CANDIDATES)) / F.col("_parts")).alias("_level"),
        *[F.when(F.col("_all") == 1, F.col("_pool")[c]).otherwise(F.col(c)).alias(c) for c in ("_n", *CANDIDATES)],
    )

    def strictest(rule: str) -> Column:
        passes = F.transform(F.col(rule), lambda k: _lower_tail(k, F.col("_n"), share) <= F.col("_level"))
        # Position of the first failure, or 0: all before it are certified.
        first_failure = F.array_position(passes, False)
        last = F.when(first_failure == 0, F.lit(len(CANDIDATES[rule]))).otherwise(first_failure - 1).cast("int")
        return F.get(F.array(*[F.lit(c) for c in CANDIDATES[rule]]), last - 1).alias(rule)

    return tested.select("_stratum", "_scope", F.struct(*[strictest(rule) for rule in CANDIDATES]).alias("_cutoffs"))


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: Risk = Risk()) -> DataFrame:
    """Each row of ``docs`` as struct ``_doc``, with ``_measures`` and ``_kept``.

    A document is rejected with fewer than 20 words, with over 30 % of its
    words in repeated 8-word windows, or above a certified cutoff of its
    stratum, or of the pool if that has too few labels. Null and empty texts have no words and are rejected. Repeated rows
    are judged alike, each on its own; a null stratum is a stratum. Without
    labels the base rules decide alone."""
    counts = F.struct(*[v.alias(k) for k, v in surface_counts(F.col("_doc.text")).items()])
    packed = docs.select(F.struct("*").alias("_doc")).select("_doc", counts.alias("_counts"))
    c = F.col("_counts")
    measures = {
        **{k: c[k] for k in surface_counts(F.lit(""))},
        "n_repeat_words": F.col("_repeated"),
        **rule_measures(c),
        "base_failed": (c["n_words"] < MIN_WORDS) | (100 * F.col("_repeated") > MAX_REPEATED_PERCENT * c["n_words"]),
    }
    measured = with_repeated_words(packed, F.col("_doc.text")).select(
        "_doc", F.struct(*[v.alias(k) for k, v in measures.items()]).alias("_measures")
    )
    cutoffs = certified_cutoffs(docs, labels, stratum, risk)
    # All cutoffs in one row, so the labelled texts are read once. It holds at most
    # ``risk.strata`` strata and is safe to broadcast at any corpus size.
    own = F.when(F.col("_scope") == "own", F.struct("_stratum", "_cutoffs"))
    pooled = F.when(F.col("_scope") == "pool", F.col("_cutoffs"))
    table = cutoffs.agg(F.collect_list(own).alias("_own"), F.first(pooled, ignorenulls=True).alias("_pooled"))
    judged = measured.join(F.broadcast(table), F.lit(True), "left")
    # A stratum of its own keeps to its cutoffs, also where one of them is null.
    matching = F.get(F.filter("_own", lambda s: s["_stratum"].eqNullSafe(F.col("_doc")[stratum])), F.lit(0))
    used = F.coalesce(matching["_cutoffs"], F.col("_pooled"))
    over = [F.coalesce(F.col("_measures")[r] > used[r], F.lit(False)) for r in CANDIDATES]
    # One test over both sides of the join: a filter on it stays above the join.
    # Taken apart, it would move below the projections and repeat their work.
    failed = F.array(F.col("_measures")["base_failed"], *over)
    return judged.select("_doc", "_measures", (~F.array_contains(failed, True)).alias("_kept"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: Risk = Risk()) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    return judge(docs, labels, stratum, risk).filter("_kept").select("_doc.*")


def document_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, base verdict and final verdict of every document."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    judged = judge(docs, corpus_table(spark, tables_dir, "labels"))
    m = F.col("_measures")
    return judged.select(
        "_doc.doc_id",
        *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")],
        F.col("_kept").alias("kept"),
        *[m[c].alias(c) for c in CANDIDATES],
    )
