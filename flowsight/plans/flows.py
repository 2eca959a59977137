"""Jobs over the packet table: sessions, features, labels and traffic reports.

Each function takes a session and the folder holding the input tables and
returns the job's result as a DataFrame, ready to show, write or compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsight.operators import features, labels, reports, sessions
from flowsight.runtime import job_dir
from flowsight.sources import bronze, csv_export, tables


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.sessionize(tables.packets(spark, data_dir))


def _labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _sessions(spark, data_dir)
    return reports.labeled_sessions(s)


def normalize_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addressed frames with one port pair whatever the transport."""
    return sessions.normalize_packets(tables.packets(spark, data_dir))


def session_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-way session key of every addressed frame."""
    return sessions.session_key(tables.packets(spark, data_dir))


def classify_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every TCP flag value seen, its frame count and its exact-string classes."""
    return sessions.classify_flags(tables.packets(spark, data_dir))


def sessionize_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-way sessions with no timeout over the whole packet table."""
    return _sessions(spark, data_dir)


def handshake_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sessions whose three-way handshake was seen."""
    return sessions.handshake_summary(_sessions(spark, data_dir))


def top_syn_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest sessions that carried a SYN."""
    return sessions.top_syn_sessions(_sessions(spark, data_dir))


def flow_features_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eighteen behavioural features of every session."""
    return features.flow_features_gold(_sessions(spark, data_dir))


def label_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule label and rule id of every session."""
    return labels.label_flows(_sessions(spark, data_dir))


def labeled_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions joined to their labels."""
    return _labeled(spark, data_dir)


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much traffic falls in each threat class."""
    return reports.label_summary(_labeled(spark, data_dir))


def label_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benign against suspicious flows, one row each."""
    return reports.label_contrast(_labeled(spark, data_dir))


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions caught by each labelling rule."""
    return reports.rule_hit_counts(_sessions(spark, data_dir))


def port_label_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label mix per protocol and destination port."""
    return reports.port_label_mix(labels.with_labels(_sessions(spark, data_dir)))


def traffic_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and frames per start hour and label."""
    return reports.traffic_by_hour(labels.with_labels(_sessions(spark, data_dir)))


def top_malicious_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty sources that start the most malicious sessions."""
    return reports.top_sources(labels.with_labels(_sessions(spark, data_dir)))


def validate_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the bronze and silver key and address constraints."""
    p = tables.packets(spark, data_dir)
    return reports.validate_layers(p, sessions.sessionize(p))


def layer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the bronze, silver and gold layers built from the packet table."""
    p = tables.packets(spark, data_dir)
    s = sessions.sessionize(p)
    return reports.layer_counts({"bronze": p, "silver": s, "gold": features.flow_features_gold(s)})


def capture_time_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated, out-of-order and zero-stamped frames per capture file."""
    return reports.capture_time_quality(tables.packets(spark, data_dir))


def duplicate_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture files that are copies of each other."""
    return reports.duplicate_captures(tables.packets(spark, data_dir),
                                      tables.capture_files(spark, data_dir))


def label_summary_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threat classes per capture folder, sessions built per folder."""
    return reports.label_summary_by_folder(tables.packets(spark, data_dir),
                                           tables.capture_files(spark, data_dir))


def reduced_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled gold flows built from packets, written as the twelve-feature header CSV and returned."""
    reduced = features.reduce_gold(features.labelled_gold(_sessions(spark, data_dir)))
    csv_export.write_features_csv(reduced, f"{job_dir(spark, 'reduced_gold')}/flow_features_csv")
    return reduced


def conform_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packet table as bronze rows with a stable id and a load time."""
    return bronze.conform_packets(tables.packets(spark, data_dir))


def export_malicious_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored evidence table: every frame of the sessions labelled malicious."""
    folder = f"{job_dir(spark, 'malicious_frames')}/evidence"
    evidence = reports.malicious_frames(tables.packets(spark, data_dir))
    evidence.write.mode("errorifexists").parquet(folder)
    return spark.read.schema(evidence.schema).parquet(folder)


def dedupe_label_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How repeated frames and copied captures shift the threat labels."""
    return reports.dedupe_label_impact(tables.packets(spark, data_dir), tables.capture_files(spark, data_dir))
