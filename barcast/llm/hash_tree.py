"""Merkle trees over tables: one hash that vouches for every row, and for each row
the hashes that prove it.

Nodes are numbered in order. Conditional aggregates spread the children of a parent
over columns, one for each slot; the columns joined are what the parent hashes, and
without a child's own column they are its siblings. As most of a tree lies in its
lowest levels, one aggregate spreads the nodes below a common ancestor some levels
up, and the levels between are computed column by column without another shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm.storage import store

#: Most slots that one aggregate spreads.
SLOTS = 8


def hash_text(*parts: Column) -> Column:
    """SHA-256 of the parts joined, as lowercase hexadecimal text; nulls are left out."""
    return F.sha2(F.concat_ws("", *parts), 256)


def row_hash(*values: Column) -> Column:
    """Hash of a row's values: each as ``-`` if null, else its number of UTF-8 bytes,
    a colon and its text, so different rows never hash the same text."""
    texts = [value.cast("string") for value in values]
    return hash_text(
        *(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)
    )


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's hash and the ``path`` of its siblings."""
    return F.aggregate(path, leaf, lambda own, step: hash_text(step["before"], own, step["after"]))


def siblings_hash(path: Column) -> Column:
    """Hash of all siblings on a path, level by level and from left to right."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda step: F.concat(step["before"], step["after"]))), 256)


def number_rows(table: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Stores ``table`` with ``position``, each row's place (from 0) in its group, and
    ``size``, the number of rows in the group.

    Rows are sorted in ranges over all groups, so a group that holds most rows is
    spread over many tasks; only the number of rows per range is summed up. Equal
    rows are dealt by their place in the input.
    """
    keys = [group, *order, "_place"]
    ranged = (
        table.withColumn("_place", F.monotonically_increasing_id())
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_place", F.monotonically_increasing_id())
    )
    ranged = store(ranged, "numbered-rows")
    ranges = ranged.groupBy(F.col(group).alias("_group"), "_range").agg(
        F.min("_place").alias("_first"), F.count("*").alias("_rows")
    )
    earlier = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        "_group",
        F.col("_range").alias("_in_range"),
        "_first",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_rows").over(Window.partitionBy("_group")).alias("size"),
    )
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_in_range"))
    position = F.col("_place") - F.col("_first") + F.col("_before")
    return ranged.join(ranges, same).select(*table.columns, position.alias("position"), "size")


def _climb(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """The ancestors some levels above ``nodes`` (``tree``, ``position``, ``hash``,
    ``size``, the number of nodes in the tree): the same columns, and for each level
    below ``steps_<level>``, what stands before and after each child, or null where
    the tree has ended."""
    slots = fanout**levels
    slot = F.col("position") % slots
    table = nodes.groupBy("tree", F.floor(F.col("position") / slots).alias("position")).agg(
        F.first("size").alias("size"),
        *(F.max(F.when(slot == i, F.col("hash"))).alias(f"child_{i}") for i in range(slots)),
    )
    steps = []
    for level in range(levels):
        count = fanout ** (levels - level)
        runs = [[F.col(f"child_{i + j}") for j in range(fanout)] for i in range(0, count, fanout)]
        around = [
            F.struct(F.concat_ws("", *run[:own]).alias("before"), F.concat_ws("", *run[own + 1 :]).alias("after"))
            for run in runs
            for own in range(fanout)
        ]
        grows = F.col("size") > 1
        parents = [F.when(grows & run[0].isNotNull(), hash_text(*run)).otherwise(run[0]) for run in runs]
        table = table.select(
            "tree",
            "position",
            F.ceil(F.col("size") / fanout).alias("size"),
            *steps,
            F.when(grows, F.array(*around)).alias(f"steps_{level}"),
            *(parent.alias(f"child_{i}") for i, parent in enumerate(parents)),
        )
        steps.append(f"steps_{level}")
    return table.withColumnRenamed("child_0", "hash")


def hash_trees(leaves: DataFrame, fanout: int = 2) -> DataFrame:
    """One tree of hashes per value of ``tree`` (never null), over rows with a ``hash``
    and what :func:`number_rows` adds.

    While a tree has several nodes, every ``fanout`` consecutive ones, fewer at the
    end, become the hash of theirs. Adds ``root`` and ``path``, for each level what
    stands ``before`` and ``after`` the row's ancestor among its parent's children.
    """
    levels = 1
    while fanout ** (levels + 1) <= SLOTS:
        levels += 1
    slots = fanout**levels
    nodes = leaves.select("tree", "position", "hash", "size")
    rounds = []
    while not rounds or not nodes.where("size > 1").isEmpty():
        rounds.append(store(_climb(nodes, fanout, levels), "tree-nodes"))
        nodes = rounds[-1].select("tree", "position", "hash", "size")

    found = nodes.select("tree", "position", F.col("hash").alias("root"), F.array().cast(PATH).alias("path"))
    for parents in reversed(rounds):
        above = parents.drop("size", "hash").join(found, ["tree", "position"]).withColumnRenamed("position", "_above")
        below = leaves if parents is rounds[0] else rounds[rounds.index(parents) - 1].select("tree", "position")
        own = [
            F.get(f"steps_{level}", F.floor(F.col("position") % slots / fanout**level).cast("int"))
            for level in range(levels)
        ]
        path = F.concat(F.filter(F.array(*own), lambda step: step.isNotNull()), "path")
        found = (
            below.withColumn("_above", F.floor(F.col("position") / slots))
            .join(above, ["tree", "_above"])
            .select(*below.columns, "root", path.alias("path"))
        )
    return found


PATH = "array<struct<before:string,after:string>>"


def manifest(table: DataFrame, group: str, order: Sequence[str], leaf: str, fanout: int = 2) -> DataFrame:
    """Hashes a table: a tree over the rows of each group in ``order``, and one over
    the groups' roots in order of the group, null first.

    ``leaf`` is the column with each row's hash. Adds ``subroot``, the root of the
    row's group, ``root``, that of the table, and ``path``, from which :func:`fold`
    computes the root. A group or table of one row is its own root. Null groups are
    a group, equal rows are leaves side by side, and an empty table stays empty.
    """
    ordered = number_rows(table.select(F.struct("*").alias("row"), F.col(group).alias("group"), *(
        F.col(c).alias(f"order_{i}") for i, c in enumerate([*order, leaf])
    )), "group", [f"order_{i}" for i in range(len(order) + 1)])
    # A group's tree is named by the group as text, marked so that null has a name too.
    name = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit("-"))
    rows = hash_trees(ordered.select("row", name.alias("tree"), "group", "position", "size", F.col(f"row.{leaf}").alias("hash")), fanout)
    rows = store(rows.select("row", "group", "tree", F.col("root").alias("subroot"), "path"), "rows-in-groups")

    groups = rows.groupBy("tree").agg(F.first("group").alias("group"), F.first("subroot").alias("hash"))
    numbered = number_rows(groups.select("group", "hash", F.col("tree").alias("name"), F.lit("").alias("tree")), "tree", ["group"])
    tops = hash_trees(numbered, fanout).select(F.col("name").alias("tree"), "root", F.col("path").alias("above"))
    return rows.join(tops, "tree").select("row.*", "subroot", "root", F.concat("path", "above").alias("path"))
