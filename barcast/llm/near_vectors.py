"""Near-duplicate vectors by hashing under many random rotations.

Vectors that share a bucket in any hash table are compared, and every pair that
reaches the threshold joins two vectors of a component. For a random rotation the
chance that a link shares a bucket depends on its angle alone, so the number of
tables follows from the threshold, whatever the size or density of the data.
Within a component all links are then counted exactly.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.components import components
from barcast.llm.inner_products import is_whole, whole_vectors
from barcast.llm.storage import store

#: Chance that a link right at the threshold shares no bucket.
MISSED = 1e-6
#: Vectors in one part of a bucket.
GROUP = 1024


def _rows(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _by_width(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ids and vectors of a batch, those of each length apart."""
    widths = batch.column(1).value_lengths().to_numpy()
    for width in np.unique(widths):
        same = batch.filter(pa.array(widths == width))
        yield same.column(0).to_numpy().astype(np.int64), _rows(same.column(1))


def _packed(rows: np.ndarray) -> pa.Array:
    """Each row as the bytes of its doubles."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1] * 8
    return pa.Array.from_buffers(
        pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows, float))]
    )


def _buckets(rows: np.ndarray) -> np.ndarray:
    """The two components farthest from zero, with their signs, as one number."""
    width, every = rows.shape[1], np.arange(len(rows))
    size = np.abs(rows)
    first = size.argmax(axis=1)
    size[every, first] = -1
    second = size.argmax(axis=1)
    ends = np.sort([2 * top + (rows[every, top] < 0) for top in (first, second)], axis=0)
    return ends[0] * 2 * width + ends[1]


def _tables(width: int, threshold: float) -> int:
    """How many tables keep the chance to miss a link at :data:`MISSED`, from
    random pairs of unit vectors whose cosine is the threshold."""
    random = np.random.default_rng(0)
    count = 2**22 // width + 1
    one, other = random.normal(size=(2, count, width))
    one /= np.linalg.norm(one, axis=1)[:, None]
    other -= (one * other).sum(axis=1)[:, None] * one
    other /= np.maximum(np.linalg.norm(other, axis=1), 1e-300)[:, None]
    near = threshold * one + np.sqrt(max(0, 1 - threshold**2)) * other
    shared = np.clip((_buckets(one) == _buckets(near)).mean(), 1 / count, 1 - 1 / count)
    return int(np.ceil(np.log(MISSED) / np.log(1 - shared)))


@lru_cache(maxsize=4)
def _rotations(width: int, threshold: float) -> list[np.ndarray]:
    """A random rotation for each table."""
    return [
        np.linalg.qr(np.random.default_rng(table).normal(size=(width, width)))[0]
        for table in range(_tables(width, threshold))
    ]


def _hashed(vectors: DataFrame, threshold: float) -> DataFrame:
    """Each vector under one ``key`` per table; only equal lengths (``width``)
    share a bucket."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, rows in _by_width(batch):
                width, packed = rows.shape[1], _packed(rows)
                for table, turn in enumerate(_rotations(width, threshold)):
                    key = _buckets(rows @ turn) + table * 4 * width * width
                    columns = [np.full(len(ids), width, np.int32), key, ids]
                    yield pa.RecordBatch.from_arrays(
                        [*map(pa.array, columns), packed], names=["width", "key", "id", "vector"]
                    )

    return vectors.select("id", "vector").mapInArrow(keys, "width int, key long, id long, vector binary")


def _joined(ids: np.ndarray, rows: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that hold together what the links among some unit vectors connect:
    each vector with the first of those it reaches."""
    linked = rows @ rows.T >= threshold
    np.fill_diagonal(linked, False)
    left = linked.any(axis=1)
    roots = np.arange(len(ids))
    for root in np.flatnonzero(left):
        new = np.array([root] if left[root] else [], int)
        while len(new):
            left[new] = False
            roots[new] = root
            new = np.flatnonzero(linked[new].any(axis=0) & left)
    reached = roots != np.arange(len(ids))
    return ids[roots[reached]], ids[reached]


def _links(vectors: DataFrame, threshold: float) -> DataFrame:
    """``a`` and ``b``: pairs that connect all vectors whose links were found.

    Large buckets are compared in parts, each of which meets every other.
    """
    hashed = _hashed(vectors, threshold)
    large = store(hashed.groupBy("width", "key").count().where(F.col("count") > GROUP), "large-buckets")
    dealt = (
        hashed.join(large, ["width", "key"], "left")
        .withColumn("parts", F.ceil(F.coalesce("count", F.lit(1)) / GROUP))
        .withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .where("parts = 1 or part <> other")
    )
    groups = dealt.groupBy("width", "key", F.least("part", "other"), F.greatest("part", "other")).agg(
        F.collect_list(F.struct("id", "vector")).alias("members")
    )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = batch.column(0).offsets.to_numpy()
            ids, vectors = batch.column(0).values.flatten()
            ids, rows = ids.to_numpy(), np.frombuffer(b"".join(vectors.to_pylist())).reshape(len(ids), -1)
            for start, end in pairwise(ends.tolist()):
                a, b = _joined(ids[start:end], rows[start:end], threshold)
                if len(a):
                    yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    return groups.where(F.size("members") > 1).select("members").mapInArrow(join, "a long, b long")


def _count_links(members: DataFrame, threshold: float) -> DataFrame:
    """``id`` and ``linked``, the exact number of vectors within the threshold
    in the same component (columns ``component``, ``id``, ``vector``, ``copies``).

    Components are packed in blocks that meet each other, so one that holds a
    large share of all vectors is counted by many tasks.
    """
    sizes = members.groupBy("component").count().withColumn("blocks", F.ceil(F.col("count") / 1024))
    part = F.pmod(F.xxhash64("id"), F.col("blocks"))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            {
                "component": group["component"].iloc[:1],
                "part": group["part"].iloc[:1],
                "blocks": group["blocks"].iloc[:1],
                "ids": [group["id"].to_numpy(np.int64).tobytes()],
                "copies": [group["copies"].to_numpy(np.int64).tobytes()],
                "rows": [np.stack(group["vector"].to_numpy()).astype(float).tobytes()],
            }
        )

    kinds = "component long, part long, blocks long, ids binary, copies binary, rows binary"
    packed = store(
        members.join(sizes, "component").withColumn("part", part).groupBy("component", "part").applyInPandas(pack, kinds),
        "component-blocks",
    )
    others = packed.select("component", F.col("copies").alias("other_copies"), F.col("rows").alias("other_rows"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ids, copies = np.frombuffer(block["ids"], np.int64), np.frombuffer(block["other_copies"], np.int64)
                rows = np.frombuffer(block["rows"]).reshape(len(ids), -1)
                other = np.frombuffer(block["other_rows"]).reshape(len(copies), -1)
                linked = (rows @ other.T >= threshold) @ copies
                yield pa.RecordBatch.from_pydict({"id": ids, "linked": linked})

    pairs = packed.drop("copies").join(others, "component")
    counted = pairs.select("ids", "rows", "other_copies", "other_rows").mapInArrow(count, "id long, linked long")
    return counted.groupBy("id").agg(F.sum("linked").alias("linked"))


def _length() -> Column:
    return F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))


def _unit_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector``, scaled to length 1, of all vectors that can link."""
    whole = whole_vectors(table, id_column, vector_column).withColumn("length", _length())
    return whole.where("length > 0").select(
        "id", F.transform("vector", lambda x: x / F.col("length")).alias("vector")
    )


def recall(
    table: DataFrame,
    found: DataFrame,
    is_audited: Column,
    threshold: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Compares the vectors of the rows in ``is_audited`` with all rows of ``table``.

    Returns one row: ``links``, the number of links of those vectors, ``found``,
    how many of them ``n_links`` counts in the result of :func:`near_duplicates`,
    and ``recall``, their share (1 if there are no links). Ids must be unique. The
    audited vectors are sent to every executor and meet every row, in blocks, so
    they should be a sample of a large table.
    """
    unit = store(_unit_vectors(table, id_column, vector_column), "unit-vectors")
    chosen = table.where(is_audited).select(F.col(id_column).alias("id"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, rows in _by_width(batch):
                for start in range(0, len(ids), GROUP):
                    part = slice(start, start + GROUP)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "width": pa.array([rows.shape[1]], pa.int32()),
                            "ids": [ids[part].tobytes()],
                            "rows": [rows[part].tobytes()],
                        }
                    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ids = np.frombuffer(block["ids"], np.int64)
                rows = np.frombuffer(block["rows"]).reshape(len(ids), -1)
                others = np.frombuffer(block["other_rows"]).reshape(-1, rows.shape[1])
                yield pa.RecordBatch.from_pydict({"id": ids, "links": (rows @ others.T >= threshold).sum(axis=1)})

    kinds = "width int, ids binary, rows binary"
    audited = unit.join(chosen, "id", "left_semi").select("id", "vector").mapInArrow(pack, kinds)
    others = unit.select("id", "vector").mapInArrow(pack, kinds).select("width", F.col("rows").alias("other_rows"))
    pairs = others.join(F.broadcast(audited), "width").select("ids", "rows", "other_rows")
    links = pairs.mapInArrow(count, "id long, links long").groupBy("id").agg((F.sum("links") - 1).alias("links"))
    counted = links.join(found.select(F.col(id_column).alias("id"), "n_links"), "id")
    total = counted.agg(
        F.coalesce(F.sum("links"), F.lit(0)).alias("links"),
        F.coalesce(F.sum(F.least("links", "n_links")), F.lit(0)).alias("found"),
    )
    return total.withColumn("recall", F.when(F.col("links") > 0, F.col("found") / F.col("links")).otherwise(1.0))


def near_duplicates(
    table: DataFrame,
    threshold: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Links vectors with a cosine of at least ``threshold``.

    Returns one row per row of ``table``: the id column, ``n_links`` (vectors
    linked directly), ``component_id`` (the smallest id reachable) and ``kept``
    (whether that is its own). Vectors that are null, zero, or hold null or
    non-finite components link with nothing, nor do vectors of different lengths.
    Repeated rows are vectors of their own, which link with each other.
    Every link is checked; one can be missed with a chance of about
    :data:`MISSED`. :func:`recall` measures the share found.
    """
    unit = store(_unit_vectors(table, id_column, vector_column), "unit-vectors")

    # Equal vectors are one node of the graph.
    equal = unit.groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    nodes = store(equal.select(F.col("node").alias("id"), "vector", "copies"), "nodes")

    groups = components(store(_links(nodes, threshold), "links"))
    counted = _count_links(groups.join(nodes, "id"), threshold)
    known = (
        nodes.join(groups, "id", "left")
        .join(counted, "id", "left")
        .select(
            "vector",
            F.coalesce("component", "id").alias("component_id"),
            (F.coalesce("linked", "copies") - 1).alias("n_links"),
        )
    )
    linkable = unit.join(known, "vector").select("id", "component_id", "n_links")
    others = (
        table.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
        .where(F.col("id").isNull() | ~is_whole(F.col("vector")) | (_length() == 0))
        .select("id", F.col("id").alias("component_id"), F.lit(0).alias("n_links"))
    )
    return linkable.union(others).select(
        F.col("id").alias(id_column),
        F.col("n_links").cast("long").alias("n_links"),
        F.col("component_id").cast("long").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"),
    )
