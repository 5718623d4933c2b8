"""Exact top-k search by inner product, pruned by norms.

Vectors are processed from the longest to the shortest in blocks. They are
rotated by the singular vectors of the whole table, so the first few components
carry most of a product and the Cauchy-Schwarz inequality bounds the rest by the
residual norms. Only vectors whose bound reaches a query's k-th best score so
far are multiplied out.

The queries are a stated set: they meet every block of vectors, in blocks.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm.storage import store

QUERIES_AT_ONCE = 1024
VECTORS_AT_ONCE = 1024
#: Rotated components that are summed before the bound is applied.
LEADING = 16
#: Longest vectors that give each query its first lower bound.
SEEDS = 4096


def is_whole(vector: Column) -> Column:
    """Whether a vector has components and all are finite; never null."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def whole_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that have an id and a whole vector."""
    named = table.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    return named.where(F.col("id").isNotNull() & is_whole(F.col("vector")))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors count as ending in zeros."""
    sizes = vectors.value_lengths().to_numpy()
    found = np.zeros((len(vectors), width))
    found[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return found


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of the whole table, from its sum of squares."""

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch.column(0), width)
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"i": range(width), "row": total.tolist()})

    sums = vectors.select("vector").mapInArrow(squares, "i long, row array<double>")
    columns = [F.sum(F.col("row")[j]).alias(str(j)) for j in range(width)]
    rows = sums.groupBy("i").agg(*columns).orderBy("i").drop("i").collect()
    return np.linalg.svd(np.array(rows, float))[0]


class _Best:
    """The best k so far of each query, and all candidates that reach them."""

    def __init__(self, ids: np.ndarray, k: int, floor: np.ndarray):
        self.ids, self.k, self.floor = ids, k, floor
        self.rows = self.scores = self.found = np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        rows, columns = np.nonzero((scores >= self.floor[:, None]) & (ids != self.ids[:, None]))
        rows = np.concatenate([self.rows, rows])
        values = np.concatenate([self.scores, scores[rows[len(self.rows) :], columns].astype(np.int64)])
        found = np.concatenate([self.found, ids[columns]])
        order = np.lexsort((found, -values, rows))
        rows, values, found = rows[order], values[order], found[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        last = rank == self.k - 1
        self.floor[rows[last]] = np.maximum(self.floor[rows[last]], values[last])
        keep = rank < self.k
        self.rows, self.scores, self.found = rows[keep], values[keep], found[keep]


def _search(
    vectors: DataFrame, queries: DataFrame, rotation: np.ndarray, k: int
) -> DataFrame:
    """The best k of each block of vectors for each query of each block."""
    width = len(rotation)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ids = np.frombuffer(block["ids"], np.int64)
                rows = np.frombuffer(block["rows"]).reshape(-1, width)
                wanted = np.frombuffer(block["query_rows"]).reshape(-1, width)
                best = _Best(
                    np.frombuffer(block["query_ids"], np.int64), k, np.frombuffer(block["floors"]).copy()
                )
                turned, asked = rows @ rotation, wanted @ rotation
                rest = np.linalg.norm(turned[:, LEADING:], axis=1)
                open_rest = np.linalg.norm(asked[:, LEADING:], axis=1)
                slack = 1e-9 * np.linalg.norm(asked, axis=1) * np.linalg.norm(rows, axis=1).max(initial=0)
                for i in range(0, len(ids), VECTORS_AT_ONCE):
                    part = slice(i, i + VECTORS_AT_ONCE)
                    bound = asked[:, :LEADING] @ turned[part, :LEADING].T
                    bound += np.outer(open_rest, rest[part]) + slack[:, None] + 1
                    near = np.flatnonzero((bound >= best.floor[:, None]).any(axis=0)) + i
                    if len(near):
                        best.add(wanted @ rows[near].T, ids[near])
                yield pa.RecordBatch.from_pydict(
                    {"query_id": best.ids[best.rows], "vec_id": best.found, "score": best.scores}
                )

    return (
        vectors.join(queries, "block")
        .select("ids", "rows", "query_ids", "query_rows", "floors")
        .mapInArrow(search, "query_id long, vec_id long, score long")
    )


def _packed(vectors: DataFrame, width: int, size: int) -> DataFrame:
    """Blocks of consecutive rows as packed ``ids`` and ``rows``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, size):
                part = batch.slice(i, size)
                yield pa.RecordBatch.from_pydict(
                    {
                        "ids": [part.column(0).to_numpy().astype(np.int64).tobytes()],
                        "rows": [_matrix(part.column(1), width).tobytes()],
                    }
                )

    return vectors.select("id", "vector").mapInArrow(pack, "ids binary, rows binary")


def _query_blocks(queries: DataFrame, width: int, blocks: int) -> DataFrame:
    """All queries dealt to numbered blocks, however the table is stored."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            {
                "block": rows["block"].iloc[:1],
                "query_ids": [rows["id"].to_numpy(np.int64).tobytes()],
                "query_rows": [_matrix(pa.array(rows["vector"], pa.list_(pa.float64())), width).tobytes()],
                "floors": [rows["floor"].to_numpy(float).tobytes()],
            }
        )

    dealt = queries.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), "id", "vector", "floor")
    return dealt.groupBy("block").applyInPandas(pack, "block long, query_ids binary, query_rows binary, floors binary")


def top_products(
    table: DataFrame,
    is_query: Column,
    k: int = 10,
    scale: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row, the
    query itself left out: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components are turned into whole numbers, ``floor(scale * x)``, so scores
    are exact and ties go to the smaller id. Rows that are null, or hold null or
    non-finite components, take no part. Shorter vectors end in zeros. Scores
    must stay below 2**53, where doubles stop being exact. Repeated rows are candidates
    of their own, but each query id is asked once, with the first of its vectors.
    """
    whole = whole_vectors(table.where(~F.isnull(id_column)), id_column, vector_column)
    scaled = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    chosen = table.where(is_query).select(F.col(id_column).alias("id")).distinct()
    vectors = store(
        whole.withColumn("vector", scaled)
        .withColumn("length", length)
        .orderBy(F.desc("length")),
        "scaled-vectors",
    )
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    rotation = _rotation(vectors, width)

    def best(candidates: DataFrame, queries: DataFrame) -> DataFrame:
        blocks = 1 + queries.count() // QUERIES_AT_ONCE
        asked = _query_blocks(queries, width, blocks).hint("merge")  # copies are too large to broadcast
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
        packed = _packed(candidates, width, 4 * VECTORS_AT_ONCE).withColumn("block", every)
        found = _search(packed, asked, rotation, k)
        by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)

    queries = vectors.join(chosen, "id", "left_semi").groupBy("id").agg(F.min("vector").alias("vector"))
    queries = queries.withColumn("floor", F.lit(float("-inf")))
    longest = vectors.orderBy(F.desc("length"), "id").limit(SEEDS)
    seeds = best(longest, queries).where(F.col("rank") == k)
    floors = seeds.select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("seed"))
    queries = queries.join(floors, "id", "left").withColumn("floor", F.coalesce("seed", "floor"))
    return best(vectors, queries).select("query_id", "rank", "vec_id", "score")
