"""The layered batch job: packets -> bronze -> silver sessions -> gold labelled flows.

Every layer is written before the next starts. Layers of one input live in
a folder keyed by that input's fingerprint, and a layer counts as done only
once Spark committed it, so a rerun or a restart after a stop resumes at the
first unfinished layer and ends with the same tables.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.operators import features, labels, reports, sessions, tcp_state
from flowsight.plans import ingest
from flowsight.runtime import job_dir, shared_dir
from flowsight.schemas import PACKETS
from flowsight.sources import bronze, captures, csv_export, tables
from flowsight.storage import committed_attempts, fingerprint


def warehouse_for(spark: SparkSession, data_dir: str, job: str) -> str:
    stamp = fingerprint(spark, [f"{data_dir.rstrip('/')}/{t}.parquet" for t in ("packets",)])
    return f"{shared_dir(spark)}/flowsight/{job}/{stamp}"


def open_run(spark: SparkSession, warehouse: str) -> str:
    """The folder of a run that stopped before its end, or else a new one, so every whole run builds its layers anew."""
    finished = committed_attempts(spark, warehouse, marker="finished/_SUCCESS")
    started = [run for run in committed_attempts(spark, warehouse, marker="") if run not in finished]
    return started[-1] if started else f"{warehouse}/attempt={uuid.uuid4().hex}"


def close_run(spark: SparkSession, run: str) -> None:
    """Mark a run as whole; its layers are never taken up again."""
    spark.range(1).write.mode("errorifexists").parquet(f"{run}/finished")


def _layer(spark: SparkSession, path: str, build) -> DataFrame:
    """The stored layer at ``path``: a committed attempt if one exists, else a new one.

    Each attempt writes its own ``attempt=<id>`` folder and counts once Spark
    committed it, so a stopped attempt is simply ignored and nothing an
    earlier run wrote is ever removed.
    """
    done = committed_attempts(spark, path)
    if not done:
        target = f"{path}/attempt={uuid.uuid4().hex}"
        build().write.mode("errorifexists").parquet(target)
        done = [target]
    return spark.read.parquet(done[0])


def build_bronze(spark: SparkSession, packets: DataFrame, warehouse: str) -> DataFrame:
    return _layer(spark, f"{warehouse}/bronze", lambda: bronze.conform_packets(packets))


def build_silver(spark: SparkSession, bronze_rows: DataFrame, warehouse: str) -> DataFrame:
    """Stored sessions plus the handshake summary and top SYN sessions next to them."""
    silver = _layer(spark, f"{warehouse}/silver_sessions",
                    lambda: sessions.sessionize(bronze_rows).withColumn("created_at", F.current_timestamp()))
    _layer(spark, f"{warehouse}/handshake_summary", lambda: sessions.handshake_summary(silver))
    _layer(spark, f"{warehouse}/top_syn_sessions", lambda: sessions.top_syn_sessions(silver))
    return silver


def build_gold(spark: SparkSession, silver: DataFrame, warehouse: str) -> DataFrame:
    """Stored labelled flows plus the label summary and contrast next to them."""
    def gold():
        return features.labelled_gold(silver).withColumn("created_at", F.current_timestamp())

    stored = _layer(spark, f"{warehouse}/gold_flows", gold)
    labeled = reports.labeled_sessions(silver)
    _layer(spark, f"{warehouse}/label_summary", lambda: reports.label_summary(labeled))
    _layer(spark, f"{warehouse}/label_contrast", lambda: reports.label_contrast(labeled))
    return stored


def run_layers(spark: SparkSession, packets: DataFrame, warehouse: str) -> dict[str, DataFrame]:
    b = build_bronze(spark, packets, warehouse)
    s = build_silver(spark, b.drop("id", "loaded_at"), warehouse)
    g = build_gold(spark, s.drop("created_at"), warehouse)
    return {"bronze": b, "silver": s, "gold": g}


def build_silver_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored session layer from the packet table."""
    run = open_run(spark, warehouse_for(spark, data_dir, "silver_job"))
    silver = build_silver(spark, tables.packets(spark, data_dir), run)
    close_run(spark, run)
    return silver


def build_gold_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored labelled-flow layer from the session layer."""
    run = open_run(spark, warehouse_for(spark, data_dir, "gold_job"))
    silver = build_silver(spark, tables.packets(spark, data_dir), run)
    gold = build_gold(spark, silver.drop("created_at"), run)
    close_run(spark, run)
    return gold


def packets_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole layered run; answers how much traffic falls in each threat class."""
    run = open_run(spark, warehouse_for(spark, data_dir, "packets_to_gold"))
    run_layers(spark, tables.packets(spark, data_dir), run)
    close_run(spark, run)
    return _layer(spark, f"{run}/label_summary", lambda: None).orderBy("severity_rank", "label")


def captures_to_gold(spark: SparkSession, folders: list[str], out_dir: str, file_id: Column | None = None) -> DataFrame:
    """Capture files of storage folders to labelled flows, past any file that does not decode.

    The .pcap files directly in ``folders`` are decoded, their connections resolved, and all layers stored under
    ``out_dir``, next to the ingest report and its counts. ``file_id`` is an expression over ``file_name`` for captures
    that carry an id in their name; without it ids follow from paths. Returns every session's features, label and rule.
    """
    files = captures.read_capture_folder(spark, folders)
    if file_id is not None:
        files = files.withColumn("file_id", file_id)
    ingest.ingest_files(spark, files, out_dir, folders=None)
    frames = tcp_state.resolve_tcp_state(ingest.stored_frames(spark, f"{out_dir}/decoded"))
    silver = run_layers(spark, frames, out_dir)["silver"]
    rule = F.struct(labels.label_expr().alias("label"), labels.rule_id_expr().alias("rule_id"))
    return features.flow_features_gold(silver.withColumn("_carry", rule)).select(
        *features.GOLD_FEATURES_WITH_KEY, "_carry.label", "_carry.rule_id")


def load_bronze(spark: SparkSession, table: str, packets: DataFrame, files: DataFrame, csv_lines: DataFrame,
                run: int | None = None) -> None:
    """Append every packet source to the bronze table: packets, captures decoded from their bytes, CSV exports.

    Each source adds the files that were not loaded from it before, as one batch.
    """
    run = run or bronze.next_run(spark, table)
    bronze.append_source(spark, table, "packets", packets, run=run)
    new = bronze.not_loaded(spark, table, "captures", captures.captures_with_content(files))
    decoded = f"{job_dir(spark, 'bronze_load')}/decoded"
    # Rows are read several times to number them; captures are decoded once.
    captures.frames_of(captures.decode_with_status(new)).write.mode("errorifexists").parquet(decoded)
    bronze.append_source(spark, table, "captures", spark.read.schema(PACKETS).parquet(decoded), run=run)
    parsed, quarantine = csv_export.read_packet_csv(csv_lines, files)
    bronze.append_source(spark, table, "csv", parsed.drop("line_no"), quarantine=quarantine, run=run)


def load_bronze_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze table after loading every source of the data folder."""
    folder = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    table = f"{shared_dir(spark)}/flowsight/bronze_load/{folder}/packet_table"
    load_bronze(spark, table, tables.packets(spark, data_dir), tables.capture_files(spark, data_dir),
                tables.capture_csv_lines(spark, data_dir))
    return bronze.read_bronze(spark, table)
