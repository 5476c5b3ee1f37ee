"""Spread documents over shards so that bytes, tokens and rows are all balanced."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from payline.llm.durable import durable

MEASURES = ["size", "tokens", "rows"]
# What a measure counts for in the packing: bytes decide, the others guide between shards that are equally full.
WEIGHTS = np.array([100.0, 1.0, 1.0])
# Bundles for the documents of each power-of-two size class.
BUNDLES = 256
# A group of equal texts above this share of a shard, in any measure, is packed as an item of its own, and one that
# no shard can hold as parts of about this share.
LARGE_SHARE = 0.125
# Rows of a shard numbered together, about.
NUMBERED_ROWS = 100_000


def place(vectors: np.ndarray, shards: int) -> np.ndarray:
    """Vector bin packing: the shard of each item.

    ``vectors`` has each item's measures as shares of one shard, the leading
    one first. Items go, largest first, where their weighted dot product with
    the shard's residual capacity is highest.
    """
    residual = np.ones((shards, vectors.shape[1]))
    out = np.zeros(len(vectors), np.int64)
    for i in np.argsort(-vectors[:, 0], kind="stable"):
        k = int(np.argmax(residual @ (WEIGHTS * vectors[i])))
        residual[k] -= vectors[i]
        out[i] = k
    return out


def assign_shards(df: DataFrame, shards: int, key: str = "doc_id", group: str = "text_key") -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to sized documents.

    ``df`` has ``key``, ``group`` (long; equal for equal texts), ``size`` and
    ``tokens``. Rows of a group stay together, unless the group is larger than
    a shard; its rows are then dealt out by their key. Small groups
    are first bundled by size class and hash, so the packing sees a bounded
    number of items whatever the number of documents; only their sums reach
    the driver. Null keys and repeated rows are rows like any other; an empty
    table gives an empty table.
    """
    spark = df.sparkSession
    rows = df.withColumn("rows", F.lit(1))
    total = rows.agg(*(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES)).first()
    fair = [max(total[m], 1) / shards for m in MEASURES]
    share = F.greatest(*(F.col(m) / F.lit(f) for m, f in zip(MEASURES, fair, strict=True)))
    # At most len(MEASURES) * shards / LARGE_SHARE groups can be this large.
    large = rows.groupBy(group).agg(*(F.sum(m).alias(m) for m in MEASURES)).where(share > LARGE_SHARE)
    parts = F.when(share > 1, F.ceil(share / F.lit(LARGE_SHARE))).otherwise(1)
    large = spark.createDataFrame([(r[0], r[1]) for r in large.select(group, parts).collect()], f"{group} long, parts long")
    bundled = rows.join(F.broadcast(large), group, "left").select(
        *df.columns,
        "rows",
        F.when(F.col("parts").isNull(), F.floor(F.log2(F.greatest("size", F.lit(1))))).otherwise(-1).cast("long").alias("kind"),
        F.when(F.col("parts").isNull(), F.pmod(F.col(group), F.lit(BUNDLES))).otherwise(F.col(group)).alias("bundle"),
        F.when(F.col("parts").isNull(), 0).otherwise(F.pmod(F.xxhash64(key), F.col("parts"))).cast("long").alias("part"),
    )
    item = ["kind", "bundle", "part"]
    sums = bundled.groupBy(*item).agg(*(F.sum(m).alias(m) for m in MEASURES)).orderBy(*item).collect()
    vectors = np.array([[r[m] for m in MEASURES] for r in sums], float).reshape(len(sums), len(MEASURES)) / fair
    placed = [(r.kind, r.bundle, r.part, int(k)) for r, k in zip(sums, place(vectors, shards), strict=True)]
    where = spark.createDataFrame(placed, "kind long, bundle long, part long, shard int")
    dealt = bundled.join(F.broadcast(where), item).select(*df.columns, "shard")

    runs = 8 + total["rows"] // (shards * NUMBERED_ROWS)
    dealt = dealt.withColumn("run", F.pmod(F.xxhash64(key, group), F.lit(runs)))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "run").agg(F.count("*").alias("n")).select("shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("shard", "run").orderBy(key, group))
    numbered = dealt.withColumn("number", number).join(starts, ["shard", "run"])
    return numbered.select(*df.columns, "shard", (F.col("start") + F.col("number") - 1).alias("slot"))


def sized(df: DataFrame, tokens: str, overhead: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The narrow rows that :func:`assign_shards` takes, computed once: key, text hash and checksum, size in bytes, tokens."""
    body = F.coalesce(F.col(text), F.lit(""))
    return durable(
        df.select(
            F.col(key).alias(key),
            F.xxhash64(body).alias("text_key"),
            (F.octet_length(body) + overhead).cast("long").alias("size"),
            F.crc32(body.cast("binary")).alias("text_crc32"),
            F.col(tokens).cast("long").alias("tokens"),
        )
    )
