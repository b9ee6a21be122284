"""Approximate nearest neighbours with shifted Hilbert curves.

Vectors are projected to a few dimensions and put in order along a Hilbert
curve, which mostly keeps near points near. One curve misses neighbours that
fall on the other side of a fold, so several are used, each with a projection
and a shift of its own. Every curve is cut into ranges of equal size. A query
searches its own range and those next to it, on every curve, by true distance
on the original vectors; the best of all curves are merged.

``ranges`` and ``reach`` set the share of the table that a query sees per
curve. Vectors with structure need a small share. Vectors spread evenly in many
dimensions have none to follow and need a large one, whatever the index.

Equal vectors do no harm: of each, only the smallest ids that could ever be
among the answers enter the search, and that limit is applied before the
shuffle. Large ranges are split into slices, so a task has a bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varzea.llm.tables import corpus_table


@dataclass(frozen=True)
class Index:
    """``fitted``: vectors, at most about, from which projections and cuts are
    taken; ``slice_rows``: vectors that one task holds. A range has at least
    ``range_rows`` vectors on average, so small tables have fewer ranges."""

    curves: int = 8
    dimensions: int = 16
    bits: int = 3
    ranges: int = 20
    reach: int = 2
    fitted: int = 20_000
    slice_rows: int = 20_000
    range_rows: int = 100

    def fit_to(self, rows: int) -> Index:
        """The same index for a table of ``rows`` vectors. Where the search around a
        query covers all ranges, one curve with a single range finds every row."""
        ranges = min(self.ranges, rows // self.range_rows)
        return replace(self, ranges=ranges) if ranges > 2 * self.reach + 1 else replace(self, ranges=1, curves=1)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of integer cells (row, dimension).

    Works down from the highest bit: each dimension either flips the lower bits
    of the first one or swaps them with its own, which turns the curve in that
    cell; the remaining Gray code is then undone."""
    axes = [a.astype("int64") for a in cells.T]
    for level in range(bits - 1, 0, -1):
        bit, lower = 1 << level, (1 << level) - 1
        for k in range(len(axes)):
            high = (axes[k] & bit) != 0
            swapped = np.where(high, 0, (axes[0] ^ axes[k]) & lower)
            axes[0] = axes[0] ^ np.where(high, lower, swapped)
            axes[k] = axes[k] ^ swapped
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    undone = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        undone ^= np.where((axes[-1] & (1 << level)) != 0, (1 << level) - 1, 0)
    key = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for a in axes:
            key = (key << 1) | (((a ^ undone) >> level) & 1)
    return key


class Curve:
    """One ordering: projection, shift and the cuts between its ranges."""

    def __init__(self, sample: np.ndarray, index: Index, seed: int):
        draw = np.random.default_rng(seed)
        width = sample.shape[1]
        self.bits = index.bits
        self.turn = np.linalg.qr(draw.normal(size=(width, width)))[0][:, : min(index.dimensions, width)]
        seen = sample @ self.turn
        self.low, self.span = seen.min(axis=0), max(float(np.ptp(seen, axis=0).max()), 1e-300)
        self.shift = draw.random(self.turn.shape[1]) / 2
        self.cuts = np.quantile(self.keys(sample), np.arange(1, index.ranges) / index.ranges)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        place = np.clip((vectors @ self.turn - self.low) / self.span, 0, 1) / 2 + self.shift
        return hilbert_keys((place * (2**self.bits - 1)).astype("int64"), self.bits)

    def ranges(self, vectors: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.cuts, self.keys(vectors), side="right")


def usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype("float64").reshape(len(column), -1)


def _nearest(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest ``rows`` of each query, by distance, then id."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if queries.num_rows and rows.num_rows:
        ids, own = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        vectors, asked = _matrix(rows["vector"]), _matrix(queries["vector"])
        for q, vector in zip(own, asked):
            away = np.sqrt(((vectors - vector) ** 2).sum(axis=1))
            others = np.flatnonzero(ids != q)
            if len(others) > k:
                near = away[others]
                others = others[near <= np.partition(near, k - 1)[k - 1]]
            best = others[np.lexsort((ids[others], away[others]))][:k]
            found.append((np.full(len(best), q), ids[best], away[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0)] * 3
    kinds = (pa.int64(), pa.int64(), pa.float64())
    return pa.table([pa.array(c.astype(t.to_pandas_dtype())) for c, t in zip(columns, kinds)], ["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10, index: Index = Index()) -> DataFrame:
    """The ``k`` nearest rows found for every row that satisfies ``queries``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` is a condition on
    ``vec_id``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``,
    the Euclidean distance; ties go to the smaller id. A row is no neighbour of
    itself. Vectors that are null, zero, or hold null or non-finite components
    take no part, nor do vectors of another length than the most common one.
    Repeated ids count once. An empty table has no answers."""
    answers = "query_id bigint, rank int, vec_id bigint, score double"
    spark = vectors.sparkSession
    clean = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    clean = clean.filter(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    lengths = clean.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "length")
    common = lengths.first()
    if not common:
        return spark.createDataFrame([], answers)
    clean = clean.filter(F.size("vector") == common["length"])
    index = index.fit_to(common["n"])
    drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < 1_000_000 * min(1.0, index.fitted / common["n"])
    sample = clean.filter(drawn).select("vector").toPandas()["vector"]
    sample = np.array(sample.tolist()) if len(sample) else np.eye(2, common["length"])
    curves = spark.sparkContext.broadcast([Curve(sample, index, seed) for seed in range(index.curves)])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = _matrix(batch.column(1))
                at = np.stack([c.ranges(matrix) for c in curves.value], axis=1).astype("int32")
                ends = pa.array(np.arange(0, at.size + 1, at.shape[1], dtype="int32"))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.ListArray.from_arrays(ends, pa.array(at.ravel()))], ["vec_id", "vector", "ranges"]
                )

    schema = "vec_id bigint, vector array<double>, ranges array<int>"
    # More than k + 1 copies of a vector can never be among k answers.
    copies = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    rows = clean.withColumn("_copy", copies).filter(F.col("_copy") <= k + 1).drop("_copy").mapInArrow(placed, schema)
    asked = clean.filter(queries).mapInArrow(placed, schema)
    slices = math.ceil(common["n"] / index.ranges / index.slice_rows)
    place = ["curve", "range", "slice"]
    rows = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(slices)).alias("slice"), "vec_id", "vector", F.posexplode("ranges").alias("curve", "range"))
    # The window keeps its width at the ends of a curve.
    width = min(2 * index.reach + 1, index.ranges)
    first = F.least(F.greatest(F.col("own") - index.reach, F.lit(0)), F.lit(index.ranges - width))
    asked = asked.select("vec_id", "vector", F.posexplode("ranges").alias("curve", "own"))
    asked = asked.select("vec_id", "vector", "curve", F.explode(F.sequence(first, first + width - 1)).alias("range"))
    asked = asked.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        return _nearest(left, right, k)

    found = asked.groupBy(*place).cogroup(rows.groupBy(*place)).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    merged = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return merged.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all others."""
    return nearest_neighbours(corpus_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
