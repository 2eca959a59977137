"""Incremental session table: newly arrived capture files join a stored session table without a rebuild.

A merge writes the mergeable state of the new frames only; readers combine a session's states. Once in a while a merge
also writes the combined state of all sessions, from which readers then start. Files merged before are skipped, so
repeating a merge changes nothing, and a merge that stops part-way counts for nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.operators.session_state import combine_states, finish_state, session_state
from flowsight.schemas import PACKETS
from flowsight.sources import batches, bronze

#: Merges after which the states are combined and stored as one.
MERGES_PER_REWRITE = 16
MERGE, WHOLE = "merge", "whole"


def current_state(spark: SparkSession, table: str) -> DataFrame:
    """One state per session, combined from the last whole state and the merges after it."""
    log = batches.log(spark, table)
    whole = log.where(F.col("source") == WHOLE).agg(F.max("run")).first()[0] or 0
    schema = session_state(spark.createDataFrame([], PACKETS)).schema
    states = batches.written(spark, table, "state", schema)
    return combine_states(states.join(log.where(F.col("run") >= whole).select("batch"), "batch", "left_semi"))


def read_sessions(spark: SparkSession, table: str) -> DataFrame:
    """The session table as of the last merge."""
    return finish_state(current_state(spark, table))


def merge_packets(spark: SparkSession, table: str, packets: DataFrame) -> DataFrame:
    """Merge the frames of files not merged before into the stored table; return the session table."""
    new = bronze.not_loaded(spark, table, MERGE, packets)
    run = bronze.next_run(spark, table)
    batch = batches.new_batch(run)
    batches.write(new.select("file_id").distinct().withColumn("source", F.lit(MERGE)), table, "files", batch)
    if not batches.written(spark, table, "files", bronze.FILES).where(F.col("batch") == batch).isEmpty():
        batches.write(session_state(new), table, "state", batch)
        batches.commit(spark, table, batch, MERGE, batch, run=run)
        if run % MERGES_PER_REWRITE == 0:
            whole = batches.new_batch(run + 1)
            batches.write(current_state(spark, table), table, "state", whole)
            batches.commit(spark, table, whole, WHOLE, whole, run=run + 1)
    return read_sessions(spark, table)
