"""Size-bounded shards by extendible hashing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsight.llm.storage import stored

_BITS = 62
_SPARE_BITS = 3


def _bits(value: Column, depth: Column) -> Column:
    return F.when(depth == 0, F.lit("all")).otherwise(F.lpad(F.bin(value), depth, "0"))


def _leaves(entries: DataFrame, bits: int, least: int, limit: int) -> DataFrame:
    """For each hash prefix ``entry`` of ``bits`` bits: the first depth at which its bucket fits the limit."""
    levels = entries.select("entry", "bytes", F.explode(F.sequence(F.lit(least), F.lit(bits))).alias("depth"))
    levels = levels.withColumn("prefix", F.expr(f"shiftright(entry, {bits} - depth)"))
    buckets = levels.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes")).where(
        F.col("shard_bytes") <= limit)
    first = F.min(F.struct("depth", "prefix", "shard_bytes"))
    return (levels.join(buckets, ["depth", "prefix"]).groupBy("entry").agg(first.alias("leaf"))
            .select("entry", "leaf.depth", _bits(F.col("leaf.prefix"), F.col("leaf.depth")).alias("shard"),
                    "leaf.shard_bytes"))


def assign_shards(docs: DataFrame, limit_bytes: int = 32 << 20) -> DataFrame:
    """Give every document a shard so that no shard's texts exceed ``limit_bytes`` of UTF-8.

    A directory over hash prefixes starts with one bucket for all documents; a bucket over the limit splits
    on the next bit of the hash of ``doc_id`` and text, and only such a bucket. Shards are named by their
    bits (``all`` when nothing had to split). Null texts and ids are allowed and count no bytes.

    Bits cannot part rows that are equal in id and text. Where such rows exceed the limit together, each
    task deals its own out by count, and a single text over the limit gets a shard of its own; these shards
    are named ``<hash>.<task>.<number>`` and have null ``shard_bytes``.

    Returns all columns of ``docs`` in a struct ``document``, with ``bytes``, ``shard`` and ``shard_bytes``.
    """
    keyed = docs.select(
        F.struct("*").alias("document"),
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - _BITS).alias("hash"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("bytes"))
    sizes = stored(keyed.select("hash", "bytes"), "shard-sizes")
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    bits = min(_BITS, max(1, math.ceil(math.log2(max(1, total / limit_bytes)))) + _SPARE_BITS)

    entry = F.shiftright(F.col("hash"), _BITS - bits)
    counted = sizes.groupBy(entry.alias("entry")).agg(F.sum("bytes").alias("bytes"))
    directory = stored(_leaves(counted, bits, 0, limit_bytes), "shard-directory")

    # Prefixes that stay too large at this many bits go on with all bits of their documents' hashes.
    crowded = sizes.withColumn("prefix", entry).join(
        directory.select(F.col("entry").alias("prefix")), "prefix", "left_anti")
    deep = _leaves(crowded.groupBy(F.col("hash").alias("entry")).agg(F.sum("bytes").alias("bytes")),
                   _BITS, bits + 1, limit_bytes)
    deep = stored(deep.select(F.col("entry").alias("hash"), F.col("shard").alias("deep_shard"),
                              F.col("shard_bytes").alias("deep_bytes")), "shard-deep-directory")

    placed = keyed.withColumn("entry", entry).join(directory, "entry", "left").join(deep, "hash", "left")
    per_shard = F.greatest(F.lit(1), F.floor(F.lit(limit_bytes) / F.greatest(F.col("bytes"), F.lit(1))))
    row = F.monotonically_increasing_id()
    in_task = F.floor(F.pmod(row, F.lit(1 << 33)) / per_shard)
    dealt = F.concat_ws(".", F.hex("hash"), F.spark_partition_id(), in_task)
    return placed.select("document", "bytes", F.coalesce("shard", "deep_shard", dealt).alias("shard"),
                         F.coalesce("shard_bytes", "deep_bytes").alias("shard_bytes"))
