"""Exact deduplication by salted digest groups that compare whole texts at every merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.llm.storage import join_groups, lower_ascii, stored


def exact_copies(docs: DataFrame, salts: int = 16, digest_digits: int = 64) -> DataFrame:
    """Find documents with equal text and name the one of each group that stays.

    Texts are equal when they are identical after lower-casing A-Z; a null text counts as empty. The row
    with the largest ``doc_id`` of each group stays; a null ``doc_id`` is smaller than any other.

    Copies are merged inside each input task first, then among the tasks that share a salt, then among the
    salts, so a text that fills a third of the table reaches the last merge as ``salts`` rows. All merges
    group by the text itself; the digest (its first ``digest_digits`` hex digits) only leads the key.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    Rows that share text and ``doc_id`` are all marked as kept when theirs is the id that stays.
    """
    rows = docs.select("doc_id", lower_ascii(F.col("text")).alias("content"))
    rows = rows.withColumn("sha", F.sha2("content", 256))
    rows = rows.withColumn("digest", F.substring("sha", 1, digest_digits))

    salted = (rows.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
              .groupBy("digest", "content", "salt")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    groups = (salted.groupBy("digest", "content")
              .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))

    # Documents find their group by digest and a second, unrelated hash. Should two groups ever agree in
    # both, the job stops instead of mixing them.
    check = F.xxhash64("content").alias("check")
    named = (groups.select("digest", check, "keep_id", "group_size").groupBy("digest", "check")
             .agg(F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"),
                  F.count("*").alias("texts"))
             .select("digest", "check", "keep_id",
                     F.when(F.col("texts") == 1, F.col("group_size"))
                     .otherwise(F.raise_error(F.lit("two texts share both hashes")).cast("bigint"))
                     .alias("group_size")))
    return (join_groups(rows.select("doc_id", "sha", "digest", check), stored(named, "text-groups"),
                        ["digest", "check"], "group_size")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha").alias("text_sha256")))
