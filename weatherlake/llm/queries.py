"""The operators of this package applied to whole tables of a data folder.

Every function takes a Spark session and the folder that holds ``<table>.parquet`` and returns a
DataFrame.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake.llm import (
    alignment,
    embeddings,
    html_text,
    language_model,
    mixing,
    packing,
    repeated_text,
    secrets,
    simhash,
    token_counts,
    top_products,
    toxicity,
)
from weatherlake.sources.tables import read_table


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near copies."""
    return simhash.simhash_groups(read_table(spark, folder, "documents")).select("doc_id", "fingerprint", "component_id")


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's number of near copies under its label and the smallest id among them."""
    return embeddings.embedding_groups(read_table(spark, folder, "embeddings"))


def toxicity_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probabilities of low quality and of toxicity, learnt from the labelled ones."""
    docs = read_table(spark, folder, "documents")
    scored = toxicity.score_texts(docs.select("doc_id", "text"), fit_toxicity(spark, folder, docs))
    return scored.select("doc_id", "toxicity.*")


def fit_toxicity(spark: SparkSession, folder: str, docs: DataFrame) -> list[toxicity.Link]:
    """The chain over the labelled categories: whether a text is of low quality, then whether it is toxic."""
    labels = read_table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return toxicity.fit_chain(docs, labels, ("low_quality", "toxic"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's secrets; a document stands for a repository and its source for the owner."""
    return secrets.secret_report(secrets.find_secrets(read_table(spark, folder, "documents")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it exceeds a context of 4,096 tokens."""
    text = F.coalesce("text", F.lit(""))
    counted = read_table(spark, folder, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_counts.token_count(F.col("text")).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 4,096 tokens."""
    return packing.pack_texts(read_table(spark, folder, "documents"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each web page's main text and its length."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", html_text.article_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mixture by source weights takes."""
    return mixing.mixture_report(read_table(spark, folder, "documents"))


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among all vectors for every vector whose id is divisible by 100."""
    found = read_table(spark, folder, "embeddings").where(top_products.usable(F.col("embedding")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = found.select(F.col("vec_id").alias("id"), scaled.alias("vector"))
    return top_products.top_products(vectors.where("id % 100 = 0"), vectors, k=10)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log probability under a model learnt from six in seven documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = language_model.score_texts(read_table(spark, folder, "documents"), train=~held_out)
    return scored.withColumn("held_out", held_out)


def repeated_text_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in strings of 200 bytes that the corpus repeats, and a digest of the rest."""
    found = repeated_text.repeated_spans(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in each document, with a digest of their groups."""
    digest = lambda groups: hashlib.sha256(groups.encode()).hexdigest()
    found = alignment.aligned_tokens(read_table(spark, folder, "documents"), describe=digest)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
