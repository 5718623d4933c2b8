"""Similarity join of texts on their word shingles, by Jaccard similarity.

Two texts link when the sets of their five-word shingles have a similarity of
at least a threshold. No link is missed, and the work avoids most pairs:

1. Every set is sorted in one order, rare shingles first. Two similar sets share
   a shingle within their first ones, so only those are listed, and a line or
   passage that many texts share is hardly ever among them.
2. Equal sets are one entry of a list, and lists of the same sets are one list. Each set first compares itself with the
   leaders that most of its lists name. Links join sets to components, and a list
   whose entries are all in one component is skipped as a whole: the answers of
   its sets follow from those known.
3. The sets in lists that still meet several components are compared across
   components. Entries are skipped by size and by position: what comes before the
   first shared shingle can't be shared, and the rest may be too short. Long lists
   are cut into blocks, and whole blocks are compared with each other by sketches,
   so that only pairs that may link become rows.

Pairs whose short sketches already differ too much are dropped; every link is
checked on the whole sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.components import components
from barcast.llm.shingles import mix, shingle_sets
from barcast.llm.storage import discard, store

TEXTS_AT_ONCE = 512
#: Sets are compared with leaders for as long as one in so many finds a link.
LEAST_GAIN = 10
#: Leaders that a set is compared with in one turn, and the share of the set's
#: size (one in so many) whose lists must name each.
LEADERS, NAMED_SHARE = 3, 16
#: Groups of shingles, by the first 18 bits of their hash, that are counted.
COUNTED_BITS = 18
COUNTED = 2**COUNTED_BITS
#: Bits of a set's sketch.
SKETCH_BITS = 1024
#: Entries of a list whose pairs are made by a plain join; longer lists are cut into
#: blocks of about so many, and each task takes at most so many against all others.
SHORT_LIST, BLOCK, SLICE = 16, 256, 4096


#: Two entries of a list that may link, and the list's weight.
MET = ["set_id", "other_id", "n", "other_n", "place", "other_place", "weight"]


def listed(size: int, percent: int) -> int:
    """How many of a set's first shingles hold one of any similar set."""
    return size + percent * size // -100 + 1 if size else 0


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Whether each of :data:`SKETCH_BITS` groups holds an odd number of a set's hashes.

    A hash that only one of two sets has changes one bit, so the sets differ in at
    least as many hashes as their sketches do in bits."""
    groups = (hashes & np.uint64(SKETCH_BITS - 1)).astype(np.int64)
    return np.packbits((np.bincount(groups, minlength=SKETCH_BITS) & 1).astype(np.uint8)).view(np.int64)


def _batches(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple]:
    for batch in batches:
        for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(i, TEXTS_AT_ONCE)
            yield part, [(text or "").encode() for text in part.column(column).to_pylist()]


def _rare_first(docs: DataFrame, text_column: str) -> np.ndarray:
    """The rank of each group of shingles by the number of texts they are in.

    Groups have a fixed number, so the table stays small for any corpus; a
    frequent shingle lifts its group above the others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTED, np.int64)
        for _, texts in _batches(batches, 0):
            hashes = np.concatenate(shingle_sets(texts))
            total += np.bincount((hashes >> np.uint64(64 - COUNTED_BITS)).astype(np.int64), minlength=COUNTED)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["part", "n"])

    counted = docs.select(text_column).mapInArrow(count, "part long, n long")
    total = np.zeros(COUNTED, np.int64)
    found = counted.groupBy("part").agg(F.sum("n").alias("n")).toArrow()
    total[found["part"].to_numpy()] = found["n"].to_numpy()
    ranks = np.empty(COUNTED, np.uint64)
    ranks[np.argsort(total, kind="stable")] = np.arange(COUNTED, dtype=np.uint64)
    return ranks


def _sets(
    docs: DataFrame, id_column: str, text_column: str, order: np.ndarray, percent: int | None = None
) -> DataFrame:
    """Per text its number of shingles, the hash of the set, and either the
    shingles it is listed under and the sketch (with ``percent``) or all (packed)."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _batches(batches, 1):
            sets = shingle_sets(texts, order)
            whole = [
                int(mix(s * np.uint64(2 * len(s) + 1)).sum(dtype=np.uint64).view(np.int64))
                if len(s)
                else None
                for s in sets
            ]
            if percent is None:
                last = {"hashes": pa.array([s.tobytes() for s in sets], pa.binary())}
            else:
                keys = [s[: listed(len(s), percent)].view(np.int64) for s in sets]
                last = {
                    "keys": pa.array(keys, pa.list_(pa.int64())),
                    "sketch": pa.array(map(sketch, sets), pa.list_(pa.int64())),
                }
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(map(len, sets), pa.int64()), pa.array(whole, pa.int64()), *last.values()],
                names=["id", "n_shingles", "set_id", *last],
            )

    kept = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = kept.schema["id"].dataType.simpleString()
    last = "hashes binary" if percent is None else "keys array<long>, sketch array<long>"
    return kept.mapInArrow(build, f"id {kind}, n_shingles long, set_id long, {last}")


def close_pairs(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sketches (``set_id``, ``n``, ``sketch``) don't
    rule out that the sets reach the threshold."""
    one = sketches.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("sketch").alias("sketch_a"))
    other = sketches.select(F.col("set_id").alias("set_b"), F.col("n").alias("n_b"), F.col("sketch").alias("sketch_b"))
    apart = F.lit(0)
    for i in range(SKETCH_BITS // 64):
        apart = apart + F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i]))
    close = (100 + percent) * apart <= (100 - percent) * (F.col("n_a") + F.col("n_b"))
    return pairs.join(one, "a").join(other, (F.col("b") == F.col("set_b")) & close).select("a", "b")


def _linked(
    candidates: DataFrame, sketches: DataFrame, members: DataFrame, texts: DataFrame, order: np.ndarray, percent: int
) -> DataFrame:
    """Stores the pairs (``a``, ``b``) whose sets reach the threshold. Whole sets are
    only made for the texts in close pairs, one for each set."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                both = np.frombuffer(a + b, np.uint64).copy()
                both.sort()
                shared = np.count_nonzero(both[1:] == both[:-1])
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    pairs = store(close_pairs(candidates, sketches, percent), "close-pairs")
    paired = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    one_text = members.join(paired, "set_id").groupBy("set_id").agg(F.min("text_id").alias("text_id"))
    # As a table its size is known, so Spark shuffles all texts only if the ids don't fit.
    wanted = store(one_text.select("text_id"), "wanted-texts")
    one_each = texts.join(wanted, "text_id", "left_semi").groupBy("text_id").agg(F.first("text").alias("text"))
    sets = store(_sets(one_each, "text_id", "text", order), "shingle-sets")
    one = sets.select(F.col("set_id").alias("a"), F.col("hashes").alias("hashes_a"))
    other = sets.select(F.col("set_id").alias("b"), F.col("hashes").alias("hashes_b"))
    compared = pairs.join(one, "a").join(other, "b").select("a", "b", "hashes_a", "hashes_b")
    links = store(compared.mapInArrow(check, "a long, b long"), "links")
    discard(sets, wanted, pairs)
    return links


def _may_link(n, place, other_n, other_place, percent: int, least=F.least):
    """Whether two sets can reach the threshold when they share the shingles at
    two places, the most of those before and all of those after. Takes columns, or
    arrays with numpy's ``least``. Never true for sets of too different sizes."""
    most = least(place, other_place) + least(n - place, other_n - other_place)
    return (100 + percent) * most >= percent * (n + other_n)


def _joined(groups: DataFrame | None, links: DataFrame) -> DataFrame:
    """Components after more links; of the earlier ones only the components are needed."""
    if groups is None:
        found = components(links)
    else:
        found = components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(links))
        discard(groups)
    discard(links)
    return found


def _with_component(lists: DataFrame, groups: DataFrame) -> DataFrame:
    found = groups.withColumnRenamed("id", "set_id")
    return lists.drop("component").join(found, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )


def _without_repeats(lists: DataFrame) -> DataFrame:
    """One list, that of the first shingle, for all with the same sets; ``weight`` is
    their number and ``entries`` the number of sets. Texts that share a passage would
    otherwise meet again at each of its shingles."""
    first = F.min(F.struct(F.col("key") < 0, "key"))  # the sets are in unsigned order
    kept = (
        lists.groupBy("key")
        .agg(F.count("*").alias("entries"), F.bit_xor(F.xxhash64("set_id")).alias("sets"))
        .groupBy("entries", "sets")
        .agg(first["key"].alias("key"), F.count("*").alias("weight"))
    )
    return lists.join(kept.select("key", "entries", "weight"), "key")


def _open_lists(lists: DataFrame, turn: int = 0) -> DataFrame:
    """Entries of the lists that still meet more than one component, with the
    list's ``leader``, another one at each turn."""
    order = F.xxhash64("set_id", F.lit(turn))
    mixed = (
        lists.groupBy("key")
        .agg(
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.min(F.struct(order, "set_id", "component", "n", "place")).alias("leader"),
        )
        .where("low <> high")
        .select("key", "leader")
    )
    return lists.join(mixed, "key")


def _leaders(lists: DataFrame, percent: int) -> DataFrame:
    """For each set the leaders, of other components, that most lists name."""
    possible = _may_link(
        F.col("n"), F.col("place"), F.col("leader.n"), F.col("leader.place"), percent
    )
    named = (
        lists.where((F.col("component") != F.col("leader.component")) & possible)
        .groupBy("set_id", "n", F.col("leader.set_id").alias("leader"))
        .agg(F.sum("weight").alias("count"))
        .where(F.col("count") * NAMED_SHARE >= F.col("n"))
        .groupBy(F.col("set_id").alias("a"))
        .agg(F.sort_array(F.collect_list(F.struct("count", "leader")), False).alias("named"))
    )
    return named.select("a", F.explode(F.slice("named", 1, LEADERS)).alias("one")).select(
        "a", F.col("one.leader").alias("b")
    )


def _met_in_short(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs of entries of different components that may link, for short lists."""
    one = lists.select("key", "weight", "set_id", "n", "place", "component")
    other = lists.select("key", "set_id", "n", "place", "component").toDF(
        "key", "other_id", "other_n", "other_place", "other_component"
    )
    return one.join(other, "key").where(
        (F.col("set_id") < F.col("other_id"))
        & (F.col("component") != F.col("other_component"))
        & _may_link(F.col("n"), F.col("place"), F.col("other_n"), F.col("other_place"), percent)
    ).select(*MET)


def _met_in_long(lists: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """:func:`_met_in_short` for lists of any length, without pairs that sketches rule out.

    A list is cut by the sets' sizes and, as ids are hashes, evenly by their ids."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for weight, *blocks in zip(*batch.columns, strict=True):
                (a, n, place, group, bits), (b, other_n, other_place, other_group, other_bits) = map(_columns, blocks)
                i, j = np.nonzero(
                    (a[:, None] < b)
                    & (group[:, None] != other_group)
                    & _may_link(n[:, None], place[:, None], other_n, other_place, percent, np.minimum)
                )
                apart = np.bitwise_count(bits[i] ^ other_bits[j]).sum(axis=1, dtype=np.int64)
                close = (100 + percent) * apart <= (100 - percent) * (n[i] + other_n[j])
                i, j = i[close], j[close]
                met = a[i], b[j], n[i], other_n[j], place[i], other_place[j], np.full(len(i), weight.as_py())
                yield pa.RecordBatch.from_arrays([pa.array(values) for values in met], names=MET)

    part = F.shiftright((F.shiftright("set_id", 40) + 2**23) * F.ceil(F.col("entries") / BLOCK), 24)
    size = F.when(F.col("entries") > BLOCK, F.floor(2 * F.log2("n"))).otherwise(0)
    entry = F.struct("set_id", F.col("n").cast("long"), F.col("place").cast("long"), "component", "sketch")
    blocks = (
        lists.join(sketches.select("set_id", "sketch"), "set_id")
        .groupBy("key", "weight", F.ceil(F.col("entries") / SLICE).alias("slices"), part.alias("part"), size.alias("size"))
        .agg(F.collect_list(entry).alias("block"), F.min("n").alias("least"), F.max("n").alias("most"))
    )
    one = blocks.withColumn("slice", F.col("part") % F.col("slices"))
    other = blocks.select(
        "key",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"),
        *(F.col(name).alias(f"other_{name}") for name in ("part", "block", "least", "most")),
    )
    pairs = one.join(other, ["key", "slice"]).where(
        (F.col("part") <= F.col("other_part"))
        & (100 * F.col("most") >= percent * F.col("other_least"))
        & (100 * F.col("other_most") >= percent * F.col("least"))
    )
    return pairs.select("weight", "block", "other_block").mapInArrow(compare, ", ".join(f"{name} long" for name in MET))


def _columns(block: pa.ListScalar) -> list[np.ndarray]:
    *numbers, sketches = block.values.flatten()
    return [*(values.to_numpy() for values in numbers), sketches.flatten().to_numpy().view(np.uint64).reshape(len(sketches), -1)]


def _across(lists: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets of different components that share a list and may link."""
    short = F.col("entries") <= SHORT_LIST
    met = _met_in_short(lists.where(short), percent).union(_met_in_long(lists.where(~short), sketches, percent))
    n, other_n = F.col("n"), F.col("other_n")
    # Nothing before the first shared shingle is shared, and of the listed ones
    # only those that were met; all that aren't listed may be.
    unlisted = F.ceil(F.greatest(n, other_n) * percent / 100) - 1
    most = F.least(n - F.col("first"), other_n - F.col("other_first"), F.col("shared") + unlisted)
    return (
        met.groupBy(F.col("set_id").alias("a"), F.col("other_id").alias("b"), "n", "other_n")
        .agg(
            F.min("place").alias("first"),
            F.min("other_place").alias("other_first"),
            F.sum("weight").alias("shared"),
        )
        .where((100 + percent) * most >= percent * (n + other_n))
        .select("a", "b")
    )


def similar_documents(
    docs: DataFrame,
    percent: int = 75,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Groups documents that are linked, directly or through others.

    Returns one row per document: the id column, ``n_shingles`` and
    ``component_id``, the smallest id in its group. Two documents link when
    their shingle sets have a similarity of at least ``percent`` %. A text with
    fewer than five words has one shingle, one that is null or has no words has
    none and links with nothing. Repeated rows are linked, rows without an id link
    others like any text but name no group; a group without ids has a null one.
    """
    order = _rare_first(docs, text_column)
    # Texts are told apart by their hash, as ids can be null or repeated.
    texts = docs.select(F.xxhash64(text_column).alias("text_id"), F.col(text_column).alias("text"))
    rows = docs.select(F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_id")).alias("row"), text_column)
    indexed = store(_sets(rows, "row", text_column, order, percent), "shingle-keys")
    members = store(indexed.select("id.id", "id.text_id", "n_shingles", "set_id"), "set-members")
    # Equal sets are listed once.
    distinct = store(
        indexed.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(
            F.first("n_shingles").cast("int").alias("n"),
            F.first("keys").alias("keys"),
            F.first("sketch").alias("sketch"),
        ),
        "distinct-sets",
    )
    discard(indexed)
    keys = distinct.select("set_id", "n", F.posexplode("keys").alias("place", "key"))
    shared = store(keys.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1").select("key"), "shared-keys")
    repeated = store(keys.join(shared, "key"), "repeated-lists")
    sketches = store(distinct.select("set_id", "n", "sketch"), "sketches")
    discard(distinct, shared)
    lists = store(_without_repeats(repeated).withColumn("component", F.col("set_id")), "lists")
    discard(repeated)

    groups, turn, many = None, 0, True
    while many:
        candidates = store(_leaders(_open_lists(lists, turn), percent), "candidates")
        new = _linked(candidates, sketches, members, texts, order, percent)
        turn, many = turn + 1, new.count() * LEAST_GAIN > candidates.count()
        groups = _joined(groups, new)
        moved = store(_with_component(lists, groups), "lists")
        discard(lists, candidates)
        lists = moved

    across = store(_across(_open_lists(lists), sketches, percent), "candidates")
    groups = _joined(groups, _linked(across, sketches, members, texts, order, percent))
    discard(lists, across, sketches)

    found = groups.select(F.col("id").alias("set_id"), F.col("component").alias("group"))
    grouped = members.select("id", "n_shingles", "set_id").join(found, "set_id", "left").withColumn(
        "group", F.coalesce("group", "set_id")
    )
    first = grouped.groupBy("group").agg(F.min("id").alias("component_id"))
    return grouped.join(first, "group", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
    )
