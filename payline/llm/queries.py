"""The operators applied to the tables of a store; each function takes the session and the store's folder.

Tokenizer files are found through the environment variable ``TOKENIZER_DIR``,
which names a folder that every machine has.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payline.llm import byte_bpe, clustering, disclosure, main_text, neighbours, packing, part_codes, prefix_hashes, quality, sharding, simhash, toxicity
from payline.llm.durable import durable
from payline.llm.token_counts import SPLIT_PATTERN, count_tokens

# Documents with more tokens than this don't fit a short training window.
TOKEN_LIMIT = 512
SHARDS = 40
# Bytes that a stored document takes besides its text.
DOCUMENT_OVERHEAD = 16
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
TOXIC_FROM = 0.5
GOOD_FROM = 0.5
NEIGHBOURS = 5


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds ``TOKEN_LIMIT``."""
    counted = count_tokens(documents(spark, base), tokenizer_file("byte_bpe_50k.json"))
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def shard_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Shard and place in it of every document, with near equal bytes in all shards."""
    counted = packing.add_length(documents(spark, base), tokenizer_file("byte_bpe_50k.json"))
    placed = sharding.assign_shards(sharding.sized(counted, "tokens", DOCUMENT_OVERHEAD), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "tokens")


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return prefix_hashes.fingerprint_with_next(documents(spark, base))


def held_out(key: str) -> Column:
    """True for the fifth of the keys whose labels are kept for evaluation."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, base: str) -> toxicity.Model:
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "toxic")
    return toxicity.train(docs, labels.where(~held_out("doc_id")))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Probability that each document is toxic, learned from the labels that aren't held out."""
    docs = documents(spark, base)
    scored = toxicity.add_toxicity(docs, toxicity_model(spark, docs, base))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = disclosure.find_personal_data(documents(spark, base))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    terms = F.transform("terms", lambda t: F.struct(t["start"].alias("start"), F.lit(len(disclosure.KINDS)).alias("rank"), F.lit("term").alias("kind"), t["end"].alias("end")))
    ranks = F.create_map(*(F.lit(x) for i, kind in enumerate(disclosure.KINDS) for x in (kind, i)))
    own = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), ranks[s["kind"]].alias("rank"), s["kind"].alias("kind"), s["end"].alias("end")))
    return found.select(
        "doc_id",
        *map(counted, disclosure.KINDS[:4]),
        F.sha2(listed(F.col("spans")).cast("binary"), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat(own, terms))).alias("spans"),
    )


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page."""
    pages = main_text.extract_main_text(spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(documents(spark, base)).withColumn("fingerprint", simhash.hex_digits(F.col("fingerprint")))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of every document goes in training sequences."""
    packed = packing.pack_documents(documents(spark, base), tokenizer_file("byte_bpe_50k.json"), END_OF_DOCUMENT, SEQUENCE_TOKENS)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The nearest other embeddings of every fiftieth one."""
    rows = spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", "embedding")
    return neighbours.nearest(rows.where(F.col("vec_id") % 50 == 0), rows, NEIGHBOURS)


def bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Checksums of every document's token ids and of what they decode to."""
    coded = byte_bpe.round_trip(documents(spark, base), tokenizer_file("byte_bpe_50k.tiktoken"), SPLIT_PATTERN)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def embeddings(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/embeddings.parquet")


def digits_sha256(numbers: Sequence[int]) -> str:
    """Checksum of integers written in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def vector_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Cluster of every embedding and its distance to the centroid, with the spread of the cluster and of all."""
    rows, centroids = clustering.cluster_vectors(embeddings(spark, base))
    rows = durable(rows)
    spread = {r["cluster"]: int(r["spread"]) for r in rows.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}
    facts = [(c, n, sum(spread.values()), digits_sha256(centroids[c].tolist())) for c, n in spread.items()]
    known = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_codes(spark: SparkSession, base: str) -> DataFrame:
    """Code of every embedding and what it loses, with the loss of all embeddings of the same label."""
    rows = embeddings(spark, base).select("vec_id", "embedding", "label")
    books = part_codes.fit_codebooks(rows)
    coded = durable(part_codes.encode(rows, books).select("vec_id", "label", "code", "error"))
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("same")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digits_sha256(books.ravel().tolist())).alias("codebooks_sha256"))


def unseen_quality(key: str) -> Column:
    """True for the third of the keys whose quality labels are kept for evaluation."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Probability that each document is good, learned from trusted good ones and unlabelled text."""
    docs = documents(spark, base)
    trusted = spark.read.parquet(f"{base}/labels.parquet").where((F.col("quality") == 1) & ~unseen_quality("doc_id"))
    model = quality.train(docs.where(~unseen_quality("doc_id")), trusted.select("doc_id"))
    scored = quality.add_quality(docs, model)
    return scored.select("doc_id", unseen_quality("doc_id").alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
