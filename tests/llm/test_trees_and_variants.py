"""Hash trees, spelling variants and packing without padding, against brute force."""

import hashlib
import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from barcast.llm import first_fit, hash_tree, spelling
from barcast.llm.vocabularies import pack_ids


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_root(nodes, fanout):
    while len(nodes) > 1:
        nodes = [sha(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_has_the_roots_and_proves_every_row(spark, fanout):
    rows = [(i, "abc"[i % 7 % 3], sha(str(i))) for i in range(40)]
    rows += [(None, None, sha("x")), (5, "lone", sha("y"))] + [(7, "b", sha("7"))] * 3  # repeated rows
    table = spark.createDataFrame(rows, "position long, tree string, hash string")  # names used inside
    found = hash_tree.manifest(table, "tree", ["position"], "hash", fanout)
    found = found.withColumn("folded", hash_tree.fold(F.col("hash"), F.col("path"))).collect()
    groups = defaultdict(list)
    for number, group, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups[group].append(leaf)
    subroots = {g: tree_root(leaves, fanout) for g, leaves in groups.items()}
    root = tree_root([subroots[g] for g in sorted(groups, key=lambda g: (g is not None, g or ""))], fanout)
    assert len(found) == len(rows)
    assert {r.root for r in found} == {r.folded for r in found} == {root}
    assert all(r.subroot == subroots[r.tree] for r in found)


def test_a_changed_row_does_not_fold_to_the_root(spark):
    table = spark.range(9).select("id", F.lit("g").alias("g"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    found = hash_tree.manifest(table, "g", ["id"], "leaf")
    assert found.where(hash_tree.fold(F.sha2(F.lit("other"), 256), F.col("path")) == F.col("root")).isEmpty()
    assert hash_tree.manifest(table.limit(0), "g", ["id"], "leaf").count() == 0


def test_row_hash_tells_values_apart(spark):
    row = spark.sql("select 12 a, 3 b, 1 c, 23 d, cast(null as int) e, '-' f, 'é' g").select(
        *(hash_tree.row_hash(*map(F.col, names)).alias(names) for names in ("ab", "cd", "e", "f", "g"))
    ).first()
    assert row["g"] == sha("2:é") and row["e"] == sha("-") and len(set(row)) == 5


def similar(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_similar_words_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COMMON_SHARE", 40)  # so that few words have common grams
    chosen = random.Random(4)
    words = {"".join(chosen.choices("abcé", k=chosen.randint(1, 9))) for _ in range(500)}
    words |= {"inter" + "".join(chosen.choices("abc", k=4)) for _ in range(60)}
    words |= {"a" * n for n in range(1, 40)} | {"b" * 3000, "b" * 2999 + "c"}
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    found = {(r.a, r.b) for r in spelling.similar_words(table).select("a", "b").collect()}
    assert found == {(a, b) for a, b in itertools.combinations(sorted(w for w in words if w[1:]), 2) if similar(a, b)}


def test_variants_follow_their_forms(spark):
    words = [("house", 40), ("houze", 20), ("houzes", 9), ("mouse", 40), ("hose", 21), ("other", 3), (None, 5)]
    table = spark.createDataFrame(words, "word string, n long")
    found = {r.word: tuple(r)[1:] for r in spelling.group_variants(table).collect()}
    assert found == {
        "house": (None, "house", 40, 3, None),
        "houze": ("house", "house", 20, 2, 40),
        "houzes": ("houze", "house", 9, 1, 20),
        "mouse": (None, "mouse", 40, 1, None),
        "hose": (None, "hose", 21, 1, None),
        "other": (None, "other", 3, 0, None),
    }
    assert spelling.group_variants(table.limit(0)).count() == 0


def test_count_words(spark):
    table = spark.createDataFrame([("The cat, the CAT2été",), (None,), ("",), ("É é the",)], "text string")
    found = {r.word: r.n for r in spelling.count_words(table).collect()}
    assert found == {"the": 3, "cat": 2, "été": 1, "É": 1, "é": 1}


def test_first_fit_fills_sequences_and_keeps_every_token():
    chosen = random.Random(9)
    for capacity in (1, 7, 64):
        for _ in range(60):
            lengths = [chosen.choice([0, 1, chosen.randint(1, 3 * capacity)]) for _ in range(chosen.randint(0, 30))]
            packed = first_fit.first_fit(lengths, capacity)
            tokens = [(d, i) for sequence in packed for d, start, n in sequence for i in range(start, start + n)]
            assert sorted(tokens) == [(d, i) for d, n in enumerate(lengths) for i in range(n)]
            sizes = [sum(n for _, _, n in sequence) for sequence in packed]
            rest = [size for size in sizes if size != capacity]
            assert all(size & (size - 1) == 0 for size in rest) and len(set(rest)) == len(rest)


def test_first_fit_takes_the_first_sequence_with_room():
    assert first_fit.first_fit([5, 3, 6, 2], 8) == [[(2, 0, 6), (3, 0, 2)], [(0, 0, 5), (1, 0, 3)]]


def test_packed_pieces_hold_the_ids(spark):
    documents = [(None, pack_ids([9, 1])), (3, pack_ids(list(range(20)))), (3, pack_ids([1])), (4, pack_ids([1]))]
    table = spark.createDataFrame([(i, bytearray(ids), "x") for i, ids in documents], "doc_id long, ids binary, start string")
    rows = first_fit.pack(table, 1, 8)
    pieces = sorted(rows.collect(), key=lambda r: (r.doc_id or 0, r.doc_tokens, r.start))
    assert b"".join(r.ids for r in pieces) == b"".join(ids for _, ids in [documents[0], documents[2], documents[1], documents[3]])
    assert first_fit.pack(table.limit(0), 1).count() == 0
