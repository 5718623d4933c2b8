"""Vector searches against comparing all pairs."""

import numpy as np
from pyspark.sql import functions as F

from barcast.llm import inner_products, near_vectors


def made_up_vectors():
    random = np.random.default_rng(4)
    centres = random.normal(size=(40, 16))
    rows = [centres[i % 40] + random.normal(0, 0.02, 16) for i in range(160)]
    rows += [centres[0] + random.normal(0, 0.02, 16) for _ in range(60)] + [centres[1], centres[1]]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15]
    return list(enumerate([row.tolist() for row in rows] + odd)), len(rows)


def test_near_duplicates_equal_all_pairs(spark):
    rows, whole = made_up_vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = near_vectors.near_duplicates(table).orderBy("vec_id").collect()
    unit = np.array([vector for _, vector in rows[:whole]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    links = unit @ unit.T >= 0.95
    assert [row.n_links for row in found] == [*(links.sum(axis=1) - 1), *[0] * (len(rows) - whole)]
    first = [int(np.argmax(row)) for row in links]  # the groups here are cliques
    assert [row.component_id for row in found] == [*first, *range(whole, len(rows))]
    assert all(row.kept == (row.component_id == row.vec_id) for row in found)


def test_tight_groups_that_link_across_are_one_component(spark):
    random = np.random.default_rng(5)
    first, second = np.linalg.qr(random.normal(size=(64, 2)))[0].T
    second = 0.96 * first + np.sqrt(1 - 0.96**2) * second
    rows = [centre + random.normal(0, 0.0005, 64) for centre in (first, second) for _ in range(8)]
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<double>")
    found = near_vectors.near_duplicates(table).orderBy("vec_id").collect()
    assert [(row.n_links, row.component_id) for row in found] == [(15, 0)] * 16


def test_lone_pairs_in_a_dense_region_are_all_found(spark):
    random = np.random.default_rng(6)

    def unit(rows):
        return rows / np.linalg.norm(rows, axis=-1, keepdims=True)

    one = unit(2 * unit(random.normal(size=64)) + unit(random.normal(size=(3000, 64))))
    side = random.normal(size=one.shape)
    side = unit(side - (side * one).sum(axis=1)[:, None] * one)
    rows = np.vstack([one, 0.952 * one + np.sqrt(1 - 0.952**2) * side])
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<double>")
    found = near_vectors.near_duplicates(table).orderBy("vec_id").collect()
    assert [(row.n_links, row.component_id) for row in found] == [(1, i % 3000) for i in range(6000)]


def test_vectors_of_every_length_are_compared(spark):
    rows = [[1.0, 2.0, 3.0], [1.0, 2.0, 3.0], [3.0, 0.0, -1.0], [2.0, 1.0], [2.0, 1.01], [1.0], [3.0], [-1.0]]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    found = near_vectors.near_duplicates(table).orderBy("vec_id").collect()
    assert [row.n_links for row in found] == [1, 1, 0, 1, 1, 1, 1, 0]
    assert [row.component_id for row in found] == [0, 0, 2, 3, 3, 5, 5, 7]


def test_recall_is_the_share_of_links_found(spark):
    rows, whole = made_up_vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = np.array([vector for _, vector in rows[:whole]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    result = [(i, int(n) - (i == 10)) for i, n in enumerate(links)]  # one link of vector 10 is left out
    found = spark.createDataFrame(result, "vec_id long, n_links long")
    audit = near_vectors.recall(table, found, F.col("vec_id") % 10 == 0).first()
    wanted = int(links[::10].sum())
    assert (audit.links, audit.found, audit.recall) == (wanted, wanted - 1, (wanted - 1) / wanted)


def test_top_products_equal_full_multiplication(spark):
    rows, whole = made_up_vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = inner_products.top_products(table, F.col("vec_id") % 10 == 0, k=7).collect()
    scaled = np.floor(np.array([vector for _, vector in rows[:whole]]) * 1024).astype(int)
    zero = rows[whole + 2][0]
    ids = np.array([*range(whole), zero])
    scaled = np.vstack([scaled, np.zeros(16, int)])
    expected = set()
    for query in np.flatnonzero(ids % 10 == 0):
        scores = scaled @ scaled[query]
        order = [i for i in np.lexsort((ids, -scores)) if i != query][:7]
        expected |= {(ids[query], rank + 1, ids[i], scores[i]) for rank, i in enumerate(order)}
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in found} == expected


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0]), (None, [1.0, 0.0]), (4, None), (4, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    near = near_vectors.near_duplicates(table).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in near) == [
        (0, 0, None, True), (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True),
        (4, 0, 4, True), (4, 0, 4, True),
    ]
    top = inner_products.top_products(table, F.col("vec_id").isin(1, 2), k=2).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in top) == [(1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 1)]
    assert near_vectors.near_duplicates(table.limit(0)).count() == 0
    assert inner_products.top_products(table.limit(0), F.lit(True)).count() == 0
