"""Classifiers, secret scanning, similar documents and page languages."""

import random
import re

import numpy as np
import pytest

import corpus_pipeline
from barcast.llm import jaccard, language, quality, secrets, toxicity
from barcast.llm.labelled import held_out


def table(spark, texts):
    rows = [(i, text, "x", "y", 0, 1.0) for i, text in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, score double"
    )


@pytest.mark.parametrize("name", ["toxic", "quality"])
def test_classifiers_on_held_out_documents(spark, tables_root, name):
    docs = spark.read.parquet(f"{tables_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{tables_root}/sf0.1/labels.parquet")
    operator = toxicity if name == "toxic" else quality
    model = operator.train(docs, labels)
    found = operator.score(docs.join(labels, "doc_id").where(held_out()), model)
    rows = found.select(name, "score").collect()
    right = np.mean([(row.score >= 0.5) == row[name] for row in rows])
    assert right > 0.95
    odd = operator.score(table(spark, [None, "", " ", "word " * 50_000]), model).collect()
    assert all(0 <= row.score <= 1 for row in odd) and odd[0].score == odd[1].score


def test_grammar_tells_denied_and_quoted_insults_apart():
    grammar, words = toxicity.Grammar(), toxicity._Words({"idiot": toxicity.STRONG})

    def clauses(text):  # made up
        return grammar.clauses(b"".join(words[w] for w in text.split()))

    plain, denied = clauses("such an idiot."), clauses("surely not an idiot.")
    assert plain != denied == clauses("one said idiot.")
    assert sum(clauses("a fine day, not a word")) == 0
    assert sum(clauses("idiot. idiot, idiot")) == 3


def test_gradients_of_the_attention_model():
    random_ = np.random.default_rng(1)
    bags = [np.column_stack([random_.normal(size=(n, quality.FEATURES)), np.ones(n)]) for n in (1, 3, 2)]
    x, starts, labels = np.concatenate(bags), quality._starts(bags), np.array([0.0, 1.0, 1.0])
    hidden = quality.HIDDEN
    shapes = (quality.FEATURES + 1, hidden), (hidden, hidden), (hidden, hidden), (hidden,), (hidden + 1,)
    weights = tuple(random_.normal(0, 0.3, shape) for shape in shapes)

    def loss():
        p = quality._forward(x, starts, weights)[0]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for slope, weight in zip(quality._gradients(x, starts, labels, weights), weights):
        place = tuple(random_.integers(0, n) for n in weight.shape)
        weight[place] += 1e-5
        above = loss()
        weight[place] -= 2e-5
        assert np.isclose(slope[place], (above - loss()) / 2e-5, rtol=1e-4, atol=1e-7)
        weight[place] += 1e-5


def test_secrets_equal_plain_matching(spark):
    # Credentials made up for the test.
    parts = ["token", "TOKEN", " ", ":", "=", '"', "'", "secret", "abcdef", "0123456789abcdef", "AKIA",
             "ABCDEFGHIJ0123456", "\n", "é", "漢", "x", "api_key", " " * 9, "password"]
    draw = random.Random(3)
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(25))) for _ in range(2000)]
    texts += [None, "", "é" * 2040 + "token = abcdefgh", "x" * 2047 + "AKIA" + "Q" * 5000]
    assign = re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
    )

    def plain(text):
        found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        return [(secrets.BASIC_KINDS[kind], start, end) for start, kind, end in sorted(found)]

    rows = secrets.find_secrets(table(spark, texts), keep=("text",))
    rows = rows.withColumn("clean", secrets.redact(rows.text, rows.secrets)).collect()
    for row in rows:
        spans = [tuple(s) for s in row.secrets if s.kind in secrets.BASIC_KINDS]
        assert spans == plain(row.text or "")
        if not row.secrets:
            assert row.clean == row.text
        else:
            covered = {i for s in row.secrets for i in range(s.start, s.end)}
            rest = "".join(c for i, c in enumerate(row.text) if i not in covered)
            assert row.clean.replace("[secret]", "") == rest


def _groups(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        last = max(len(words) - 4, 1) if words else 0
        sets.append({tuple(words[i : i + 5]) for i in range(last)})
    group = list(range(len(texts)))
    for b, two in enumerate(sets):
        for a, one in enumerate(sets[:b]):
            if one and two and 100 * len(one & two) >= 75 * len(one | two) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def test_similar_documents_equal_comparing_all_pairs(spark):
    draw = random.Random(8)
    texts = [None, "", "  ", "a b", "A  b", "a b c", "a b c d e", "a b c d e"]
    shared = [f"common{i}" for i in range(60)]
    for size in (8, 12, 30, 70, 150, 400):
        for _ in range(4):
            base = [f"w{draw.randrange(5000)}" for _ in range(size)]
            for changes in range(5):
                copy = list(base)
                for _ in range(changes * size // 100 + (changes > 2)):
                    copy[draw.randrange(size)] = f"v{draw.randrange(5000)}"
                texts.append(" ".join(copy))
            texts.append(" ".join(base[:40] + shared))
    rows = jaccard.similar_documents(table(spark, texts)).orderBy("doc_id").collect()
    assert [(row.n_shingles, row.component_id) for row in rows] == _groups(texts)


def test_many_unlike_variants_of_a_text_make_few_candidates(spark, monkeypatch):
    for name, value in (("SHORT_LIST", 4), ("BLOCK", 16), ("SLICE", 32), ("LEAST_GAIN", 0)):
        monkeypatch.setattr(jaccard, name, value)
    draw = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(120):  # most don't link with any other
        copy = list(base[: 150 - i % 7])
        for _ in range(3 if i % 4 == 0 else 11):
            copy[draw.randrange(len(copy))] = f"v{draw.randrange(10**6)}"
        texts.append(" ".join(copy))
    candidates, across = [], jaccard._across

    def counted(*arguments):
        found = across(*arguments)
        candidates.append(found.count())
        return found

    monkeypatch.setattr(jaccard, "_across", counted)
    rows = jaccard.similar_documents(table(spark, texts)).orderBy("doc_id").collect()
    assert [(row.n_shingles, row.component_id) for row in rows] == _groups(texts)
    assert len({row.component_id for row in rows}) > 60 and candidates[0] < 500


def test_lists_of_the_same_sets_become_the_first_of_them(spark):
    rows = [(key, one) for key, sets in ((-5, (1, 2)), (7, (1, 2)), (9, (2, 1)), (8, (1, 3))) for one in sets]
    kept = jaccard._without_repeats(spark.createDataFrame(rows, "key long, set_id long"))
    found = {(r.key, r.set_id, r.entries, r.weight) for r in kept.collect()}
    assert found == {(7, 1, 2, 3), (7, 2, 2, 3), (8, 1, 2, 1), (8, 3, 2, 1)}


def test_sketches_keep_every_link_and_drop_most_other_pairs(spark):
    random = np.random.default_rng(7)
    base = random.integers(0, 2**63, 400, np.uint64)
    # Variants of one set with more and more other members; half of them don't link with it.
    sets = [np.append(base[changed:], random.integers(0, 2**63, changed, np.uint64)) for changed in range(0, 114)]
    sketches = [(i, len(s), jaccard.sketch(s).tolist()) for i, s in enumerate(sets)]
    pairs = spark.createDataFrame([(0, i) for i in range(1, len(sets))], "a long, b long")
    sketches = spark.createDataFrame(sketches, "set_id long, n int, sketch array<long>")
    close = {row.b for row in jaccard.close_pairs(pairs, sketches, 75).collect()}
    linked = {i for i in range(1, len(sets)) if 100 * (400 - i) >= 75 * (400 + i)}
    assert linked <= close and len(close - linked) < 25


def test_texts_without_an_id_link_others(spark):
    words = [f"word{i}" for i in range(44)]
    ends = words[:40], words[2:42], words[4:]  # the first and the last don't link
    rows = [(7, ends[0]), (None, ends[1]), (3, ends[2]), (3, ends[2]), (None, []), (9, [])]
    docs = spark.createDataFrame([(i, " ".join(text), "x") for i, text in rows], "doc_id long, text string, set_id string")
    found = jaccard.similar_documents(docs).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found) == [
        (0, 0, 0), (0, 36, 3), (3, 36, 3), (3, 36, 3), (7, 36, 3), (9, 0, 9),
    ]
    assert jaccard.similar_documents(docs.limit(0)).count() == 0


def test_page_languages(spark, tables_root):
    letters = language.learn_letters(spark.read.parquet(f"{tables_root}/sf0.01/documents.parquet"))
    pages = spark.read.parquet(f"{tables_root}/sf0.01/pages.parquet")
    # Two pages made up without any text or address.
    odd = spark.createDataFrame([(-1, None, None), (-2, "", "<p>")], pages.select("page_id", "url", "html").schema)
    found = language.identify(pages.select("page_id", "url", "html").union(odd), letters)
    rows = found.join(pages, "page_id", "left").collect()
    assert len(rows) == pages.count() + 2 and all(0 < row.probability <= 1 for row in rows)
    same = [f'lang="{row.language}"' in row.html[:60] for row in rows if row.html]
    assert np.mean(same) > 0.9


def test_page_languages_equal_a_plain_fusion(spark):
    random = np.random.default_rng(3)
    letters = {name: np.log(random.dirichlet(np.ones(language.BUCKETS))) for name in ("de", "en", "fr")}
    # Pages made up for the test: one host with one page, two suffixes, a repeated row and no address.
    rows = [(1, "a.de", "de", "ein kurzer Text"), (2, "a.de", "de", "noch ein Text"), (3, "b.de", "en", "some words"),
            (4, "c.com", "en", "more of these words"), (4, "c.com", "en", "more of these words"),
            (5, "c.com", "", "encore des mots"), (None, "", "fr", "mots")]
    pages = spark.createDataFrame(
        [(number, f"http://{host}/x" if host else None, f'<html lang="{said}">{text}') for number, host, said, text in rows],
        "page_id long, url string, html string")

    evidence = []
    for *_, text in rows:
        triples = language._triples(" " + text)
        sums = np.array([letters[name][triples].sum() for name in letters])
        sums *= min(1, language.FULL_TRIPLES / len(triples))
        evidence.append(sums - sums.max())
    weights = np.array([np.exp(e) / np.exp(e).sum() for e in evidence])
    expected = []
    for i, (number, host, said, _) in enumerate(rows):
        others = [j for j in range(len(rows)) if j != i]
        prior = np.full(3, 1 / 3)
        for group in (others, [j for j in others if rows[j][1].split(".")[-1] == host.split(".")[-1]],
                      [j for j in others if rows[j][1] == host]):
            prior = (weights[group].sum(axis=0) + language.SMOOTHING * prior) / (len(group) + language.SMOOTHING)
        declared = weights[[j for j in range(len(rows)) if rows[j][2] == said]].sum(axis=0)
        fused = np.exp(evidence[i]) * (declared + 0.1) / (weights.sum(axis=0) + 1) * prior
        expected.append((str(number), list(letters)[fused.argmax()], round(fused.max() / fused.sum(), 9)))
    found = language.identify(pages, letters).collect()
    assert sorted((str(r.page_id), r.language, round(r.probability, 9)) for r in found) == sorted(expected)


def test_copies_are_dropped_by_text_whatever_their_doc_id(spark):
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(40)) for name in ("a", "b", "c", "d"))
    rows = [(7, one), (7, one), (3, one), (None, two), (None, three), (5, three), (5, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert {tuple(row) for row in kept.collect()} == {(3, one), (None, two), (5, three), (5, four)}
    assert kept.count() == 4


def test_stages_keep_extra_columns_and_take_empty_tables(spark):
    # A made-up credential.
    rows = [(1, "password = hunter2hunter2 and more words here", 44, "a", 0.5), (2, None, 0, "b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, secrets string, score double")
    redacted = corpus_pipeline.redact_secrets(spark, docs, "")
    assert redacted.columns == docs.columns
    first, second = redacted.orderBy("doc_id").collect()
    assert "hunter2" not in first.text and first.n_chars == len(first.text) and first.secrets == "a"
    assert tuple(second) == rows[1]
    assert corpus_pipeline.drop_copies(spark, docs, "").columns == docs.columns
    for stage in (corpus_pipeline.redact_secrets, corpus_pipeline.drop_copies, corpus_pipeline.pack_sequences):
        assert stage(spark, docs.limit(0), "").count() == 0
