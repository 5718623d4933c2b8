"""Language of web pages from several kinds of evidence, fused by Bayes' rule.

How likely the page's text is in each language comes from letter triples
counted over documents of known language. What the markup declares is weighed by
how reliable such declarations turn out to be. The prior comes from the other
pages of the host, smoothed towards its address suffix and that towards all
pages, so a host with few pages says little.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.storage import store

BUCKETS = 1 << 14
#: Triples of a page that count in full. Neighbouring triples repeat each other,
#: so a long text isn't certain beyond measure.
FULL_TRIPLES = 60
#: Pages that a prior counts as much as its next wider group.
SMOOTHING = 5.0

_HIDDEN = r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^>]*>|&\w+;"


def _triples(text: str) -> np.ndarray:
    raw = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.int64)
    return ((raw[:-2] * 961 + raw[1:-1]) * 961 + raw[2:]) % 1000003 % BUCKETS


def learn_letters(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> dict[str, np.ndarray]:
    """Log-probabilities of hashed letter triples for each language, counted
    over all documents that have a text and a language."""
    known = docs.select(text_column, language_column).dropna()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, language in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total = totals.setdefault(language, np.zeros(BUCKETS, np.int64))
                total += np.bincount(_triples(text), minlength=BUCKETS)
        for language, total in totals.items():
            yield pa.RecordBatch.from_pydict(
                {"language": [language] * BUCKETS, "bucket": np.arange(BUCKETS), "n": total}
            )

    counts = known.mapInArrow(count, "language string, bucket long, n long")
    found: dict[str, np.ndarray] = {}
    for language, bucket, n in counts.groupBy("language", "bucket").agg(F.sum("n")).collect():
        found.setdefault(language, np.full(BUCKETS, 0.5))[bucket] += n
    return {language: np.log(n / n.sum()) for language, n in sorted(found.items())}


def _evidence(text: Column, letters: dict[str, np.ndarray]) -> Column:
    table = np.column_stack(list(letters.values()))

    @F.pandas_udf("array<double>")
    def likelihoods(texts: pd.Series) -> pd.Series:
        found = []
        for value in texts.fillna(""):
            triples = _triples(value)
            sums = table[triples].sum(axis=0) * min(1.0, FULL_TRIPLES / max(len(triples), 1))
            found.append((sums - sums.max()).tolist())
        return pd.Series(found, dtype=object)

    return likelihoods(text)


def _totals(counts: DataFrame, by: list[str], level: str) -> DataFrame:
    """The weight of each language and the number of pages in each group."""
    return counts.groupBy(*by, "language").agg(
        F.sum("weight").alias(f"{level}_weight"), F.sum("pages").alias(f"{level}_pages")
    )


def _prior(languages: int) -> Column:
    """A language's share among the other pages of the host, smoothed towards that of
    the address suffix, of all pages and of an even guess. The page itself isn't
    counted, so that a host with one page doesn't confirm it."""
    prior = F.lit(1 / languages)
    for level in ("overall", "suffix", "host"):
        others = F.greatest(F.col(f"{level}_weight") - F.col("weight"), F.lit(0.0))
        prior = (others + SMOOTHING * prior) / (F.col(f"{level}_pages") - 1 + SMOOTHING)
    return prior


def identify(pages: DataFrame, letters: dict[str, np.ndarray]) -> DataFrame:
    """``page_id``, ``language`` and ``probability`` of every page (columns
    ``page_id``, ``url`` and ``html``). Repeated rows are pages of their own.

    A page without text or address is judged by the evidence that is left; at
    equal probabilities the first language by name wins. Without any known
    language the result has no language.
    """
    if not letters:
        return pages.select("page_id", F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://(?:[^/@]*@)?([^/:?#]*)", 1))
    html = F.coalesce(F.col("html"), F.lit(""))
    declared = F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    names = F.array(*map(F.lit, letters))
    scored = pages.select(
        F.monotonically_increasing_id().alias("row"),
        "page_id",
        host.alias("host"),
        F.substring_index(host, ".", -1).alias("suffix"),
        declared.alias("declared"),
        _evidence(F.regexp_replace(html, _HIDDEN, " "), letters).alias("text"),
    )
    total = F.expr("aggregate(text, 0D, (a, x) -> a + exp(x))")
    each = store(
        scored.withColumn("total", total)
        .select("row", "page_id", "host", "suffix", "declared", "total", F.posexplode("text").alias("number", "evidence"))
        .withColumn("language", F.element_at(names, F.col("number") + 1))
        .withColumn("weight", F.exp("evidence") / F.col("total"))
        .drop("number", "total"),
        "page-evidence",
    )
    counts = each.groupBy("host", "suffix", "declared", "language").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("pages")
    )
    priors = (
        _totals(counts, ["host", "suffix"], "host")
        .join(_totals(counts, ["suffix"], "suffix"), ["suffix", "language"])
        .join(_totals(counts, [], "overall"), "language")
    )

    # How often pages in a language declare each language.
    said = counts.groupBy("declared", "language").agg(F.sum("weight").alias("n"))
    in_all = counts.groupBy("language").agg(F.sum("weight").alias("all"))
    reliable = said.join(in_all, "language").select(
        "declared", "language", ((F.col("n") + 0.1) / (F.col("all") + 1)).alias("said")
    )
    fused = F.col("evidence") + F.log("said") + F.log(_prior(len(letters)))
    posterior = (
        each.join(reliable, ["declared", "language"])
        .join(priors, ["host", "suffix", "language"])
        .groupBy("row")
        .agg(
            F.first("page_id").alias("page_id"),
            F.min(F.struct((-fused).alias("against"), "language")).alias("best"),
            F.sum(F.exp(fused)).alias("total"),
        )
    )
    return posterior.select(
        "page_id", "best.language", (F.exp(-F.col("best.against")) / F.col("total")).alias("probability")
    )
