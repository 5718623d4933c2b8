"""Jobs that apply the training-data operators to whole tables.

Each takes the session and the folder of the tables, as the other jobs do.
Tokenizer files are read from ``$TOKENIZER_DIR`` unless a folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm import (
    byte_bpe,
    first_fit,
    inner_products,
    jaccard,
    language,
    near_vectors,
    packing,
    quality,
    secrets,
    token_counts,
    toxicity,
)
from barcast.llm.labelled import held_out
from barcast.llm.vocabularies import vocabulary_path
from barcast.sources.tables import read_table

#: Documents dealt to one packing group.
DOCUMENTS_PER_GROUP = 20_000
#: Bytes of text dealt to one group where ids travel with their documents.
BYTES_PER_GROUP = 32 << 20


def byte_bpe_round_trip(
    spark: SparkSession, tables_dir: str, vocabularies: str | None = None
) -> DataFrame:
    """Encode every document to byte-level BPE ids and decode them again.

    Returns one row per document with the number of tokens and digests of the
    ids (packed little-endian uint32) and of the decoded bytes, which equals
    the digest of the text.
    """
    ranks = vocabulary_path("byte_bpe_multi_50k.tiktoken", vocabularies)
    encoded = byte_bpe.encode_texts(read_table(spark, tables_dir, "documents"), ranks)
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(
    spark: SparkSession, tables_dir: str, vocabularies: str | None = None
) -> DataFrame:
    """Tokenise every document and pack the pieces into 2048-token sequences.

    Returns one row per piece: where its ids begin in the document, how many
    there are, their checksum, and the sequence and offset they are placed at.
    """
    documents = read_table(spark, tables_dir, "documents")
    return pack_documents(documents, vocabulary_path("word_bpe_49k.json", vocabularies))


def pack_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """:func:`packed_sequences` for any table of documents."""
    pieces = packing.checksums(packing.token_pieces(documents, tokenizer_path))
    groups = max(1, documents.count() // DOCUMENTS_PER_GROUP)
    return packing.pack(pieces, groups).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn a toxicity grammar from part of the labels and score every
    document; ``held_out`` marks documents whose labels weren't used."""
    documents = read_table(spark, tables_dir, "documents")
    model = toxicity.train(documents, read_table(spark, tables_dir, "labels"))
    return _scores(toxicity.score(documents.select("doc_id", "text"), model), 0.5)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn which passages make a document good from part of the labels and
    score every document; ``held_out`` marks those whose labels weren't used."""
    documents = read_table(spark, tables_dir, "documents")
    model = quality.train(documents, read_table(spark, tables_dir, "labels"))
    return _scores(quality.score(documents.select("doc_id", "text"), model), 0.3)


def _scores(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find credentials and keys in every document: the number of each basic
    kind, a digest of the basic spans, and all spans as text."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))
    count = {
        kind: F.size(secrets.of_kinds(F.col("secrets"), (kind,))).cast("long")
        for kind in secrets.BASIC_KINDS
    }
    basic = secrets.of_kinds(F.col("secrets"), secrets.BASIC_KINDS)
    return found.select(
        "doc_id",
        *(count[kind].alias(f"n_{kind}") for kind in secrets.BASIC_KINDS),
        F.sha2(secrets.span_list(basic), 256).alias("base_sha256"),
        secrets.span_list(F.col("secrets")).alias("spans"),
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose five-word shingles are at least 75% the same."""
    return jaccard.similar_documents(read_table(spark, tables_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link embeddings with a cosine of at least 0.95, whatever their labels."""
    return near_vectors.near_duplicates(read_table(spark, tables_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return inner_products.top_products(embeddings, F.col("vec_id") % 100 == 0)


def document_token_counts(
    spark: SparkSession, tables_dir: str, vocabularies: str | None = None
) -> DataFrame:
    """Tokens of every document under a unigram vocabulary."""
    model = vocabulary_path("piece_bpe_32k.model", vocabularies)
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), model)


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page, from its text, markup and address."""
    letters = language.learn_letters(read_table(spark, tables_dir, "documents"))
    return language.identify(read_table(spark, tables_dir, "pages"), letters)


def unpadded_sequences(
    spark: SparkSession, tables_dir: str, vocabularies: str | None = None
) -> DataFrame:
    """Tokenise every document and pack all tokens into 2048-token sequences
    without padding. Returns one row per piece, with the checksum of its ids."""
    documents = read_table(spark, tables_dir, "documents")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    encoded = first_fit.token_ids(documents, vocabulary_path("byte_bpe_50k.tiktoken", vocabularies))
    return first_fit.pack(encoded, 1 + size // BYTES_PER_GROUP).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
