"""The bronze layer: decoded frames with a stable row id and a load time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsight.functions.ranking import running_position
from flowsight.schemas import BRONZE as BRONZE_SCHEMA
from flowsight.schemas import PACKETS
from flowsight.sources import batches

PACKET_TABLE_COLUMNS = [f.name for f in PACKETS.fields]

# Frame numbers per ranking bucket; one capture file spans many buckets.
FRAMES_PER_BUCKET = 1 << 20


def stable_index(packets: DataFrame, start: Column | int = 0) -> DataFrame:
    """Number the rows 0..N-1 (plus ``start``) in (file_id, frame_number, content) order.

    The numbering depends only on the rows, not on partitioning or task
    order, so every run over the same input gives every row the same id.
    Exact copies are interchangeable, so their order among themselves does
    not matter.
    """
    cols = PACKET_TABLE_COLUMNS
    bucket = F.struct(F.col("file_id"), F.floor(F.col("frame_number") / FRAMES_PER_BUCKET))
    ordered = running_position(
        packets.select(*cols), [], bucket,
        [F.col(c).asc_nulls_first() for c in cols if c != "file_id"], out="_pos",
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return ordered.withColumn("id", (F.col("_pos") + start_col).cast("bigint")).drop("_pos")


def conform_packets(packets: DataFrame, loaded_at: Column | None = None,
                    start: Column | int = 0) -> DataFrame:
    """Bronze rows: every packet row as often as it occurs, plus ``id`` and ``loaded_at``."""
    indexed = stable_index(packets, start)
    return indexed.select(
        "id",
        *PACKET_TABLE_COLUMNS,
        (loaded_at if loaded_at is not None else F.current_timestamp()).alias("loaded_at"),
    )


# --- The append-only bronze table: rows in ``data``, loaded files in ``files``, rejected lines in ``quarantine`` ---

FILES = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("source", T.StringType())])


def read_bronze(spark: SparkSession, table: str) -> DataFrame:
    """The committed rows of a bronze table."""
    return batches.read(spark, table, "data", BRONZE_SCHEMA).select(*BRONZE_SCHEMA.fieldNames())


def load_history(spark: SparkSession, table: str) -> DataFrame:
    """One row per committed batch that added rows: its run, source, number of files and rows, and first id."""
    return batches.log(spark, table).where("rows > 0").select(
        "run", "source", "files", "rows", "first_id", "committed_at")


def not_loaded(spark: SparkSession, table: str, source: str, rows: DataFrame) -> DataFrame:
    """The rows whose file was not loaded from ``source`` yet."""
    done = batches.read(spark, table, "files", FILES).where(F.col("source") == source)
    return rows.join(done.select("file_id").distinct(), "file_id", "left_anti")


def next_run(spark: SparkSession, table: str) -> int:
    return (batches.log(spark, table).agg(F.max("run")).first()[0] or 0) + 1


def append_rows(spark: SparkSession, table: str, source: str, rows: DataFrame, quarantine: DataFrame | None = None,
                key: str | None = None, run: int | None = None) -> int:
    """Append all ``rows`` as one batch and return their number; without rows or rejected lines nothing is logged.

    Ids go on after the largest one in the table, whoever wrote it, so batch loads and streams can share a table.
    """
    first_id = batches.log(spark, table).agg(F.max(F.col("first_id") + F.col("rows"))).first()[0] or 0
    batch = batches.new_batch(first_id)
    batches.write(conform_packets(rows.select(*PACKET_TABLE_COLUMNS), start=first_id), table, "data", batch)
    here = F.col("batch") == batch
    stored = batches.written(spark, table, "data", BRONZE_SCHEMA).where(here)
    files = stored.select("file_id")
    if quarantine is not None:
        batches.write(quarantine, table, "quarantine", batch)
        rejected = batches.written(spark, table, "quarantine", quarantine.schema).where(here)
        files = files.unionByName(rejected.select("file_id"))
    batches.write(files.distinct().withColumn("source", F.lit(source)), table, "files", batch)
    if batches.written(spark, table, "files", FILES).where(here).isEmpty():
        return 0
    count, with_rows = stored.agg(F.count("*"), F.count_distinct("file_id")).first()
    batches.commit(spark, table, batch, source, key or batch, run or next_run(spark, table), with_rows, count, first_id)
    return count


def append_source(spark: SparkSession, table: str, source: str, rows: DataFrame,
                  quarantine: DataFrame | None = None, run: int | None = None) -> int:
    """Append the rows and rejected lines of every file not loaded from ``source`` before; return rows added.

    Rerunning or resuming a load adds each file once, also a file of which every line was rejected.
    """
    if quarantine is not None:
        quarantine = not_loaded(spark, table, source, quarantine)
    return append_rows(spark, table, source, not_loaded(spark, table, source, rows), quarantine, run=run)
