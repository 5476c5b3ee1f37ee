"""Training corpus pipeline: drop toxic documents and near duplicates, blank personal data, pack sequences.

``STAGES`` lists the stages in order. Each takes the session, what the stage
before it kept, and the folder of the tables; :func:`run` writes every stage's
result as Parquet to the shared checkpoint folder and reads it back for the
next, so a lost executor costs no finished stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payline.config import require_shared_checkpoint_dir
from payline.llm import disclosure, packing, queries, simhash, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity classifier doesn't reject."""
    model = queries.toxicity_model(spark, docs, sf_dir)
    return toxicity.add_toxicity(docs, model, out="__toxicity").where(F.col("__toxicity") < queries.TOXIC_FROM).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_per_group(docs)


def blank_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blank personal data and the terms that reveal it; ``n_chars`` follows the new text."""
    return disclosure.sanitise(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences; one row per piece, with its ids."""
    return packing.pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.json"), queries.END_OF_DOCUMENT, queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", blank_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    folder = f"{require_shared_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{number}")
    return docs
