"""From raw documents to training shards, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with all their columns. ``run``
writes every stage's result to the session's shared folder, so a lost executor never costs more than a stage.
"""

from pyspark.sql import DataFrame, SparkSession

from flowsight.llm.decontaminate import without_passages
from flowsight.llm.mixing import mix_sources, repeat_documents
from flowsight.llm.sharding import assign_shards
from flowsight.llm.similar_documents import one_of_each
from flowsight.llm.storage import stored
from flowsight.llm.toxicity import without_toxic
from flowsight.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity grammar does not reject."""
    return without_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_passages(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated, or left out, so that sources have their shares of the words."""
    return repeat_documents(mix_sources(docs))


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their ``shard``, its size, and their own size in ``bytes``; these replace columns of that name."""
    placed = assign_shards(docs)
    own = [f"document.`{name}`" for name in docs.columns if name not in ("bytes", "shard", "shard_bytes")]
    return placed.select(*own, "bytes", "shard", "shard_bytes")


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
