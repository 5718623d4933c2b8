"""Spelling variants: words one letter apart, grouped under their commonest form.

Similar words are found through an index of grams of variable length. A gram grows
letter by letter while many words hold it, so common beginnings such as "inter" count
as one gram and rare ones stay short. A dictionary of the common grams decides that;
from where a gram starts, its letters alone tell where it ends, so a letter changed
elsewhere in a word doesn't affect it.

For each letter of a word the grams that a change there affects are known, and of the
others the rarest is listed. Whatever a single change does, both words then stand in
the list of the same gram, with the same letters on one side of it. Only words that
meet in such a list are compared.
"""

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.storage import store

#: Letters of the shortest gram and, in long words, of the longest.
SHORTEST, LONGEST = 2, 6
#: A gram is common when more than one word in so many holds it. So the dictionary
#: has at most this many times the mean word length of grams of each length.
COMMON_SHARE = 2000
#: Marks for the beginning and the end of a word, which no word holds.
BEGIN, END = "^", "$"
#: Distinct words or grams that a task counts before it passes them on.
HELD = 500_000

_WORD = re.compile("[A-Za-z\u00c0-\u00ff]+")


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``word`` and ``n``, how often it occurs in all texts. Words are runs of Latin
    letters, with A-Z in lower case; null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).drop_null().to_pylist():
                # Only ASCII letters change in bytes.
                found.update(_WORD.findall(text.encode().lower().decode()))
            if len(found) > HELD:
                yield _counts(found, "word")
                found.clear()
        yield _counts(found, "word")

    return docs.select(text_column).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counts(found: Counter, name: str) -> pa.RecordBatch:
    columns = [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=[name, "n"])


def longest_gram(letters: int) -> int:
    """The most letters a gram may have in words of so many letters and in those with
    one more: a change leaves as many on one side of it, marks included."""
    return max(SHORTEST, min(LONGEST, (letters + 2) // 2))


def _common_grams(words: DataFrame) -> dict[str, int]:
    """The grams that many words hold, and in how many they are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for word in batch.column(0).to_pylist():
                text = BEGIN + word + END
                for size in range(SHORTEST, LONGEST + 1):
                    found.update({text[i : i + size] for i in range(len(text) - size + 1)})
                if len(found) > HELD:
                    yield _counts(found, "gram")
                    found.clear()
        yield _counts(found, "gram")

    least = words.count() // COMMON_SHARE
    grams = words.select("word").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {row["gram"]: row["n"] for row in grams.where(F.col("n") > least).toLocalIterator()}


def list_keys(word: str, longest: int, common: dict[str, int]) -> set[str]:
    """The lists that a word stands in: for every single change, the rarest gram that it
    doesn't affect, with all letters on the side away from the change."""
    text = BEGIN + word + END
    grams = []
    for start in range(len(text) - SHORTEST + 1):
        end, held = start + SHORTEST, 0
        while (n := common.get(text[start:end])) is not None and end - start < longest and end < len(text):
            end, held = end + 1, n
        if n is None:
            grams.append(((0, held, text[start:end]), start, end))
        elif end - start == longest:
            grams.append(((1, n, text[start:end]), start, end))
    grams.sort()
    keys = set()
    # A change is a letter replaced or left out, or one put in between two letters.
    for first, after in [(i, i + 1) for i in range(1, len(text) - 1)] + [(i, i) for i in range(1, len(text))]:
        for _, start, end in grams:
            if end <= first:
                keys.add(text[:end])
                break
            if start >= after:
                keys.add(text[start:])
                break
    return keys


def similar_words(words: DataFrame) -> DataFrame:
    """Pairs of distinct words (``a`` < ``b``) that differ by one letter put in, left
    out or replaced, with how often each occurs (``n_a``, ``n_b``). Words of one letter,
    which would all be similar, have no part in pairs."""
    words = words.where(F.length("word") > 1)
    common = _common_grams(words)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = [], []
            for row, word in enumerate(batch.column(0).to_pylist()):
                for longest in {longest_gram(len(word)), longest_gram(len(word) - 1)}:
                    mine = list_keys(word, longest, common)
                    keys += [f"{longest}{key}" for key in mine]
                    rows += [row] * len(mine)
            met = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), *met.columns], names=["key", "word", "n"])

    lists = words.select("word", "n").mapInArrow(listed, "key string, word string, n long")
    lists = store(lists.withColumn("key", F.xxhash64("key")), "gram-lists")
    one, other = lists.toDF("key", "a", "n_a"), lists.toDF("key", "b", "n_b")
    near = (F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1)
    return one.join(other, (one["key"] == other["key"]) & near).select("a", "b", "n_a", "n_b").distinct()


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Finds the form of which each word is a variant.

    ``words`` has distinct ``word`` and ``n``. A word's ``form`` is the commonest
    similar word (the first in code-point order among equals), if it occurs at least
    ``times`` as often; otherwise null. Adds ``root``, the end of the chain of forms,
    the word itself if it has none, ``n_near``, the number of similar words, and
    ``form_n``, how often the form occurs. Null words are left out; an empty table gives
    no rows.
    """
    words = store(words.where(F.col("word").isNotNull()).select("word", "n"), "words")
    pairs = similar_words(words)
    ends = F.explode(
        F.array(
            F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("n")),
            F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("n")),
        )
    )
    best = (
        pairs.select(ends.alias("pair"))
        .groupBy("pair.word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("pair.n"), "pair.near")).alias("best"))
        .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.col1")).alias("near_n"))
    )
    has_form = F.col("near_n") >= times * F.col("n")
    formed = store(
        words.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(has_form, F.col("near")).alias("form"),
            F.when(has_form, F.col("near_n")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(formed.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(links: DataFrame) -> DataFrame:
    """Follows every link (``word``, ``root``) to its end; each turn doubles the steps
    taken. Forms are commoner than their variants, so there are no circles."""
    links = store(links, "roots")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = store(links.join(ahead, "root", "left").select("word", "root", "next"), "roots")
        if moved.where(F.col("next").isNotNull()).isEmpty():
            return links
        links = moved.select("word", F.coalesce("next", "root").alias("root"))
