"""How much frames that arrive late change the session table, one arriving file at a time.

A batch may hold many files; each is compared with all files before it. Per session only its greatest time and its
earliest frame are stored, so frames of earlier batches are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsight.operators.sessions import normalize_packets, with_session_key
from flowsight.schemas import PACKETS
from flowsight.sources import batches
from flowsight.streaming.ingest import read_arrivals, start

DIRECTION = ["src_ip", "src_port", "dst_ip", "dst_port"]
COUNTS = ["frames", "late_frames", "turned_sessions", "turned_frames"]
EFFECTS = T.StructType([T.StructField(name, T.LongType()) for name in ("file_id", *COUNTS)])
_FIRST = T.StructType([
    T.StructField("frame_time_epoch", T.DoubleType()), T.StructField("file_id", T.LongType()), T.StructField("frame_number", T.LongType()),
    T.StructField("direction", T.StructType([T.StructField(name, T.IntegerType() if "port" in name else T.StringType()) for name in DIRECTION]))])
#: The greatest time and the earliest frame of a session in one batch.
STATE = T.StructType([T.StructField("session_id", T.StringType()), T.StructField("protocol", T.IntegerType()),
                      T.StructField("greatest", T.DoubleType()), T.StructField("first", _FIRST)])
_SESSION = ["session_id", "protocol"]


def _of(rows: DataFrame, others: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on keys that may be NULL."""
    named = others.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return rows.join(named, same, how).drop(*[f"_{k}" for k in keys])


def _addressed(frames: DataFrame) -> DataFrame:
    """Frames with addresses and their session; a time that is no number counts as missing."""
    return with_session_key(normalize_packets(frames)).withColumn("frame_time_epoch", F.nanvl("frame_time_epoch", F.lit(None).cast("double")))


def _extremes(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_SESSION).agg(F.max("greatest").alias("greatest"), F.min("first").alias("first"))


def _steps(frames: DataFrame) -> DataFrame:
    """Every session's frames in every file: their number, greatest time and earliest one."""
    first = F.struct("frame_time_epoch", "file_id", "frame_number", F.struct(*DIRECTION).alias("direction"))
    return _addressed(frames).groupBy(*_SESSION, "file_id").agg(
        F.count("*").alias("frames"), F.max("frame_time_epoch").alias("greatest"), F.min(first).alias("first"))


def _effects(frames: DataFrame, steps: DataFrame, stored: DataFrame) -> DataFrame:
    """What every file of a batch changes, given the state stored before it."""
    known = _extremes(_of(stored, steps.select(*_SESSION), _SESSION, "left_semi"))
    # The stored state comes before all files of the batch.
    earlier = Window.partitionBy(*_SESSION).orderBy(F.col("step").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    walked = steps.withColumn("step", F.col("file_id")).unionByName(known, allowMissingColumns=True).select(
        *_SESSION, "file_id", "frames", "first", F.max("greatest").over(earlier).alias("reached"),
        F.min("first").over(earlier).alias("before")).where("frames is not null")
    now = F.least("before", "first")["direction"]
    turned = (F.col("before").isNotNull() & ~now.eqNullSafe(F.col("before")["direction"])).cast("bigint")
    walked = walked.withColumn("turned", turned)
    reached = walked.where("reached is not null").select(*_SESSION, "file_id", "reached")
    late = _of(_addressed(frames).select(*_SESSION, "file_id", "frame_time_epoch"), reached, [*_SESSION, "file_id"], "inner").where(
        "frame_time_epoch < reached")
    zero = F.lit(0).cast("bigint")
    parts = [
        walked.select("file_id", "frames", zero.alias("late_frames"), F.col("turned").alias("turned_sessions"),
                      (F.col("turned") * F.col("frames")).alias("turned_frames")),
        late.groupBy("file_id").agg(F.count("*").alias("late_frames")).select(
            "file_id", zero.alias("frames"), "late_frames", zero.alias("turned_sessions"), zero.alias("turned_frames")),
        # Files without addressed frames give zeros.
        frames.select("file_id").distinct().select("file_id", *[zero.alias(c) for c in COUNTS])]
    every = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return every.groupBy("file_id").agg(*[F.sum(c).alias(c) for c in COUNTS])


def stream_late_frames(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int = 1,
                       available_now: bool = True):
    """Start measuring the packet files that arrive in ``landing``; each holds one capture.

    Files count one by one, those of a batch in file_id order, so the size of batches changes no result. The stored
    state and the batch log carry on after a stop, so no file is counted twice or left out.
    """
    def write(batch: DataFrame, batch_id: int, key: str) -> None:
        name = batches.new_batch(batch_id)
        steps = _steps(batch).cache()
        try:
            batches.write(_effects(batch, steps, batches.read(spark, table, "state", STATE)), table, "effects", name)
            batches.write(_extremes(steps), table, "state", name)
            batches.commit(spark, table, name, "effects", key)
        finally:
            steps.unpersist()

    return start(spark, read_arrivals(spark, landing, PACKETS, files_per_batch), table, checkpoint, write, available_now)


def late_frames(spark: SparkSession, table: str) -> DataFrame:
    """Per file: its frames, those earlier than what their session had reached, and sessions that changed direction.

    ``turned_frames`` are the file's frames in sessions whose direction it changed.
    """
    return batches.read(spark, table, "effects", EFFECTS).groupBy("file_id").agg(*[F.sum(c).alias(c) for c in COUNTS])
