"""From raw documents to packed training sequences, one stage after another.

Each stage takes the session, the documents and the folder of the input tables.  All but the last
return documents with the columns they got; ``run`` writes each stage's result and reads it again
for the next one, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake.llm import mixing, packing, queries, secrets, simhash, toxicity
from weatherlake.llm.shared import shared_folder
from weatherlake.sources.tables import read_table


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` of texts that a stage has changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the classifier chain finds toxic."""
    scores = toxicity.chain_scores(F.col("text"), queries.fit_toxicity(spark, folder, docs))
    return docs.where(~scores["is_toxic"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return simhash.keep_one_per_group(docs, simhash.simhash_groups(docs))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces every secret found; all documents stay."""
    return _with_length(secrets.mask_secrets(docs, secrets.find_secrets(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes from each source the words that its weight asks for; a document may come twice."""
    return _with_length(mixing.mix_texts(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places every document in training sequences."""
    return packing.pack_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder and returns the last one's result."""
    folder = f"{shared_folder(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
