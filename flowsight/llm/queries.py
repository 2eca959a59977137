"""Corpus jobs over a data folder: one function ``(spark, data_dir) -> DataFrame`` per operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.llm.decontaminate import find_passages
from flowsight.llm.exact_copies import exact_copies
from flowsight.llm.language_scores import score_language
from flowsight.llm.licenses import scan_licenses
from flowsight.llm.mixing import mix_sources
from flowsight.llm.personal_data import KINDS, find_personal_data
from flowsight.llm.repeated_lines import drop_repeated_lines
from flowsight.llm.sharding import assign_shards
from flowsight.llm.similar_documents import similar_documents
from flowsight.llm.toxicity import score_toxicity
from flowsight.llm.url_filter import judge_urls
from flowsight.sources.tables import read_table

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_copies(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_licenses(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("document.doc_id", "size", "source_size", "target", "taken")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    placed = assign_shards(read_table(spark, data_dir, "documents"))
    return placed.select("document.doc_id", "bytes", "shard", "shard_bytes")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_documents(read_table(spark, data_dir, "documents"), words=4, percent=85)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_repeated_lines(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents like those that people labelled as good score low."""
    good = read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id").distinct()
    return score_language(read_table(spark, data_dir, "documents"), good)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document; a digest stands for the strict formats' places."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    strict = F.filter("spans", lambda s: s["strict"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(strict), 256).alias("base_sha256"), listed("spans").alias("spans"))
