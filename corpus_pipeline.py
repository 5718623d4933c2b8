"""Prepare a training corpus: from raw documents to packed token sequences.

    from corpus_pipeline import run
    packed = run(spark, "/data/tables")

Each stage takes the documents that the stage before kept, and its result is
written to the shared folder before the next one starts. All stages but the
last return the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm import jaccard, jobs, quality, secrets, toxicity
from barcast.llm.storage import store
from barcast.llm.vocabularies import vocabulary_path
from barcast.sources.tables import read_table


def _whole_rows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the whole ``row``, whatever else it holds."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity below 0.5."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score(_whole_rows(docs), model).where("score < 0.5").select("row.*")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a quality of at least 0.3."""
    model = quality.train(docs, read_table(spark, sf_dir, "labels"))
    return quality.score(_whole_rows(docs), model).where("score >= 0.3").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of exact and
    near copies. Only its text makes a row a copy: rows without a doc_id, or with one
    that another text has too, count as documents of their own."""
    content = F.concat_ws(" ", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text")
    rows = _whole_rows(docs).withColumn("key", F.md5(content))
    groups = jaccard.similar_documents(rows, id_column="key").join(rows.select("key", "doc_id").distinct(), "key")
    order = F.struct(F.isnull("doc_id"), "doc_id", "key")
    first = groups.groupBy("component_id").agg(F.min_by("key", order).alias("key"))
    return rows.join(first.select("key"), "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials and keys replaced by a mark."""
    found = secrets.find_secrets(_whole_rows(docs), keep=("row",))
    text = secrets.redact(F.col("row.text"), F.col("secrets"))
    redacted = found.select("row.*", text.alias("_redacted"), (F.size("secrets") > 0).alias("_changed"))
    length = F.when(F.col("_changed"), F.length("_redacted")).otherwise(F.col("n_chars"))
    changed = {"text": F.col("_redacted"), "n_chars": length.cast(docs.schema["n_chars"].dataType)}
    return redacted.select(*(changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2048 tokens."""
    return jobs.pack_documents(docs, vocabulary_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near duplicates", drop_copies),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
