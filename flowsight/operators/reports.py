"""Reports over sessions and labelled flows.

Every report aggregates first and only then orders, ranks or windows, so
the windows here run over a handful of aggregated rows, never over raw
frames or sessions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsight.operators.labels import RULES, label_flows, rules_table
from flowsight.schemas import LABELS_BY_SEVERITY

#: Frames from which on a session's frames are not brought together to be joined to its label.
LARGE_SESSION = 100_000


def labeled_sessions(sessions: DataFrame, rules=RULES) -> DataFrame:
    """Sessions joined to their labels on session_id = flow_id.

    Both sides come from the same sessions, so the join is computed without
    building the sessions twice: rows sharing a session_id (a NULL protocol
    and protocol 0 print alike) are few, and a window over session_id pairs
    every session with every label of its key, exactly as the join would.
    """
    from flowsight.operators.labels import with_labels

    s = with_labels(sessions, rules).select("session_id", "protocol", "src_ip", "dst_ip", "dst_port",
                                            "packet_count", "duration", "label", "rule_id")
    same_key = Window.partitionBy("session_id")
    paired = s.withColumn("_labels", F.collect_list(F.struct("label", "rule_id")).over(same_key))
    return paired.select("session_id", "protocol", "src_ip", "dst_ip", "dst_port", "packet_count", "duration",
                         F.explode("_labels").alias("_l")).select(
        "session_id", "protocol", "src_ip", "dst_ip", "dst_port", "packet_count", "duration",
        F.col("_l.label").alias("label"), F.col("_l.rule_id").alias("rule_id"))


def severity_rank(label_col="label"):
    """1 for malicious, 2 suspicious, 3 benign, 4 background, NULL otherwise."""
    pos = F.array_position(F.array(*[F.lit(x) for x in LABELS_BY_SEVERITY]), F.col(label_col))
    return F.when(pos > 0, pos.cast("int"))


def label_summary(labeled: DataFrame) -> DataFrame:
    """Flows, share and typical size and length per label, in severity order."""
    per_label = labeled.groupBy("label").agg(
        F.count(F.lit(1)).alias("flows"),
        F.avg("packet_count").alias("_avg_packets"),
        F.avg("duration").alias("_avg_duration"),
        F.min("packet_count").alias("min_packets"),
        F.max("packet_count").alias("max_packets"),
    )
    everything = Window.partitionBy()
    return per_label.select(
        "label",
        severity_rank().alias("severity_rank"),
        "flows",
        F.round(F.col("flows") * F.lit(100.0) / F.sum("flows").over(everything), 2)
        .cast("double").alias("share_pct"),
        F.round("_avg_packets", 0).cast("double").alias("avg_packets"),
        F.round("_avg_duration", 0).cast("double").alias("avg_duration"),
        "min_packets",
        "max_packets",
    ).orderBy("severity_rank", "label")


def label_contrast(labeled: DataFrame, labels=("benign", "suspicious")) -> DataFrame:
    """One row per requested label: flows, mean duration and packets (whole numbers).

    A label with no flows still gets its row, with 0 flows and NULL means.
    One pass computes every label's figures; the rows are then unpacked.
    """
    aggs = []
    for i, lab in enumerate(labels):
        hit = F.col("label") == F.lit(lab)
        aggs += [
            F.count_if(hit).alias(f"f{i}"),
            F.avg(F.when(hit, F.col("duration"))).alias(f"d{i}"),
            F.avg(F.when(hit, F.col("packet_count"))).alias(f"p{i}"),
        ]
    one = labeled.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(lab).alias("label"),
            F.col(f"f{i}").alias("flows"),
            F.round(F.col(f"d{i}"), 0).cast("double").alias("avg_duration"),
            F.round(F.col(f"p{i}"), 0).cast("double").alias("avg_packets"),
        )
        for i, lab in enumerate(labels)
    ])
    return one.select(F.inline(rows))


def class_distribution(flows: DataFrame, label: str = "label") -> DataFrame:
    """Rows per class, ranked largest first, with the table's total and class count."""
    counts = flows.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    return counts.select(
        F.col(label).alias("label"),
        "rows",
        F.row_number().over(Window.orderBy(F.desc("rows"), F.asc(label))).alias("rank"),
        F.sum("rows").over(everything).alias("total_rows"),
        F.count(F.lit(1)).over(everything).alias("classes"),
    )


def rule_hit_counts(sessions: DataFrame, rules=RULES) -> DataFrame:
    """Sessions caught by each rule, including rules that never fire."""
    spark = sessions.sparkSession
    hits = label_flows(sessions, rules).groupBy("rule_id").agg(F.count(F.lit(1)).alias("sessions"))
    table = rules_table(spark, rules)
    return (
        table.join(hits, "rule_id", "left")
        .select("rule_id", "label", F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
                "position")
        .orderBy("position")
        .drop("position")
    )


def port_label_mix(sessions_labeled: DataFrame) -> DataFrame:
    """Sessions per (protocol, destination port), split by label."""
    return sessions_labeled.groupBy("protocol", "dst_port").agg(
        F.count(F.lit(1)).alias("flows"),
        *[F.count_if(F.col("label") == lab).alias(lab) for lab in LABELS_BY_SEVERITY],
    )


def utc_hour(epoch_seconds: Column) -> Column:
    """The UTC hour an epoch time falls in, as a time-zone-free timestamp.

    Built from the day number and hour of day, so it does not depend on the
    session's time zone.
    """
    hours = F.floor(epoch_seconds / 3600).cast("bigint")
    day = F.date_from_unix_date(F.floor(hours / 24).cast("int"))
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                F.pmod(hours, F.lit(24)).cast("int"), F.lit(0), F.lit(0))


def traffic_by_hour(sessions_labeled: DataFrame) -> DataFrame:
    """Sessions and frames per (UTC start hour, label)."""
    hour = utc_hour(F.col("start_time"))
    return sessions_labeled.groupBy(hour.alias("hour_start"), "label").agg(
        F.count(F.lit(1)).alias("flows"),
        F.sum("packet_count").alias("packets"),
    )


def top_sources(sessions_labeled: DataFrame, label: str = "malicious", k: int = 20) -> DataFrame:
    """The k source addresses that start the most sessions of one label."""
    per_src = (
        sessions_labeled.where(F.col("label") == label)
        .groupBy("src_ip")
        .agg(
            F.count(F.lit(1)).alias("flows"),
            F.count_distinct("dst_ip").alias("destinations"),
            F.sum("packet_count").alias("packets"),
        )
    )
    order = [F.desc("flows"), F.asc("src_ip")]
    top = per_src.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "src_ip", "flows", "destinations", "packets",
    )


def validate_layers(packets: DataFrame, sessions: DataFrame) -> DataFrame:
    """Violation counts of the layer constraints, one row per rule."""
    bronze = packets.agg(
        (F.count(F.lit(1)) - F.count_distinct("file_id", "frame_number")).alias("bronze_frame_repeat"),
        F.count_if(F.col("ip_src").isNull() | F.col("ip_dst").isNull()).alias("bronze_missing_address"),
    )
    silver = sessions.agg(
        (F.count(F.lit(1)) - F.count_distinct("session_id")).alias("silver_key_repeat"),
        F.count_if(F.col("src_ip").isNull() | F.col("dst_ip").isNull()).alias("silver_missing_address"),
    )

    def unpack(df: DataFrame) -> DataFrame:
        rows = F.array(*[F.struct(F.lit(c).alias("rule"), F.col(c).cast("bigint").alias("violations"))
                         for c in df.columns])
        return df.select(F.inline(rows))

    return unpack(bronze).unionByName(unpack(silver))


def layer_counts(layers: dict[str, DataFrame]) -> DataFrame:
    """Row count per named layer, one row each, in the given order."""
    out = None
    for name, df in layers.items():
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("layer"), "rows")
        out = one if out is None else out.unionByName(one)
    return out


def capture_time_quality(packets: DataFrame, bucket_frames: int = 65536) -> DataFrame:
    """Per capture file: frames, distinct frames, out-of-order frames, zero stamps, time span.

    A frame is out of order when its time is below the greatest time of any
    lower frame number in the file. That running maximum is computed in
    buckets of ``bucket_frames`` frame numbers: a per-bucket maximum over the
    small bucket table gives each bucket's offset, and a window inside each
    bucket finishes the job, so no file is ever held by a single task.
    """
    t = F.col("frame_time_epoch")
    basics = packets.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count_if(t == 0).alias("zero_time"),
        F.min(F.when(t > 0, t)).alias("first_time"),
        F.max(F.when(t > 0, t)).alias("last_time"),
    )
    frames = (
        packets.groupBy("file_id", "frame_number")
        .agg(F.max(t).alias("t_max"), F.min(t).alias("t_min"))
        .withColumn("bucket", F.floor(F.col("frame_number") / bucket_frames))
    )
    bucket_max = frames.groupBy("file_id", "bucket").agg(F.max("t_max").alias("bucket_max"))
    before = Window.partitionBy("file_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_max.select("file_id", "bucket", F.max("bucket_max").over(before).alias("prior_max"))
    inside = Window.partitionBy("file_id", "bucket").orderBy("frame_number").rowsBetween(
        Window.unboundedPreceding, -1)
    judged = (
        frames.join(offsets, ["file_id", "bucket"], "inner")
        .withColumn("lower_max", F.greatest(F.max("t_max").over(inside), F.col("prior_max")))
        .groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("distinct_frames"),
            F.count_if(F.col("t_min") < F.col("lower_max")).alias("out_of_order"),
        )
    )
    return basics.join(judged, "file_id", "inner").select(
        "file_id", "frames", "distinct_frames", "out_of_order", "zero_time", "first_time", "last_time"
    )


def duplicate_captures(packets: DataFrame, files: DataFrame) -> DataFrame:
    """Pairs of files with the same name and the same set of distinct frames.

    Each file's distinct rows (file_id ignored) are reduced to a 128-bit
    order-free fingerprint: two seeded 64-bit row hashes summed exactly as
    decimals, plus the distinct-row count. Files then pair up only with
    files of equal name and fingerprint, so no quadratic candidate set is
    ever formed.
    """
    cols = [c for c in packets.columns if c != "file_id"]
    # The hash passes over NULLs, so which columns are NULL goes in as well.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in cols])
    hashed = packets.select(
        "file_id",
        F.xxhash64(nulls, *cols).alias("h1"),
        F.xxhash64(F.lit("flowsight"), nulls, *cols).alias("h2"),
    )
    distinct_rows = hashed.groupBy("file_id", "h1", "h2").agg(F.count(F.lit(1)).alias("_c"))
    prints = distinct_rows.groupBy("file_id").agg(
        F.sum(F.col("h1").cast("decimal(38,0)")).alias("s1"),
        F.sum(F.col("h2").cast("decimal(38,0)")).alias("s2"),
        F.count(F.lit(1)).alias("frames"),
    )
    named = prints.join(files.select("file_id", "file_name"), "file_id", "inner")
    a = named.alias("a")
    b = named.alias("b")
    pairs = a.join(
        b,
        (F.col("a.file_name") == F.col("b.file_name"))
        & (F.col("a.s1") == F.col("b.s1"))
        & (F.col("a.s2") == F.col("b.s2"))
        & (F.col("a.frames") == F.col("b.frames"))
        & (F.col("a.file_id") < F.col("b.file_id")),
        "inner",
    )
    return pairs.select(
        F.col("a.file_name").alias("file_name"),
        F.col("a.file_id").alias("file_id_a"),
        F.col("b.file_id").alias("file_id_b"),
        F.col("a.frames").alias("frames"),
    )


def label_summary_by_folder(packets: DataFrame, files: DataFrame) -> DataFrame:
    """Flows and frames per (folder, label), with sessions built separately per folder."""
    from flowsight.operators.labels import label_expr
    from flowsight.operators.sessions import sessionize

    tagged = packets.join(files.select("file_id", "folder"), "file_id", "inner")
    sessions = sessionize(tagged, by=("folder",))
    return (
        sessions.withColumn("label", label_expr())
        .groupBy("folder", "label")
        .agg(F.count(F.lit(1)).alias("flows"), F.sum("packet_count").alias("packets"))
    )


def malicious_frames(packets: DataFrame) -> DataFrame:
    """Every packet row, in both directions, of the sessions labelled malicious, with session and rule.

    Frames are never grouped by session: only the keys of malicious sessions are joined to them. Sessions with at least
    ``LARGE_SESSION`` frames are few and joined by broadcast, so that no task gets all frames of one of them.
    """
    from flowsight.functions.keys import session_key
    from flowsight.operators.labels import with_labels
    from flowsight.operators.sessions import sessionize

    found = with_labels(sessionize(packets)).select(
        "session_id", F.col("protocol").alias("_protocol"), "packet_count",
        F.when(F.col("label") == "malicious", F.col("rule_id")).alias("rule_id"))
    large = found.where(F.col("packet_count") >= LARGE_SESSION).select(
        F.col("session_id").alias("_large"), F.col("_protocol").alias("_large_protocol"), F.col("rule_id").alias("_large_rule"))
    small = found.where((F.col("packet_count") < LARGE_SESSION) & F.col("rule_id").isNotNull()).drop("packet_count")

    key = session_key(F.col("ip_src"), F.coalesce("tcp_srcport", "udp_srcport"), F.col("ip_dst"),
                      F.coalesce("tcp_dstport", "udp_dstport"), F.col("ip_proto"))
    frames = packets.where("ip_src is not null and ip_dst is not null").withColumn("_session", key)
    same = (F.col("_session") == F.col("_large")) & F.col("ip_proto").eqNullSafe(F.col("_large_protocol"))
    frames = frames.join(F.broadcast(large), same, "left").where("_large is null or _large_rule is not null")
    # Frames that have their rule by now get keys that no session has, one for each task.
    dealt = F.when(F.col("_large").isNull(), F.col("_session")).otherwise(F.concat("_session", F.lit("#"), F.spark_partition_id()))
    same = (F.col("_dealt") == F.col("session_id")) & F.col("ip_proto").eqNullSafe(F.col("_protocol"))
    rule = F.coalesce("_large_rule", "rule_id")
    return frames.withColumn("_dealt", dealt).join(small, same, "left").where(rule.isNotNull()).select(
        F.col("_session").alias("session_id"), rule.alias("rule_id"), *packets.columns)


def dedupe_label_impact(packets: DataFrame, files: DataFrame) -> DataFrame:
    """Sessions per (label with repeated frames, label with each frame counted once), and the frames removed.

    Frames are repeats when they agree in every column and come from files of the same name. Of repeats the row
    with the smallest ``file_id`` stays. A file that is not listed shares its name with no other.
    """
    from flowsight.operators.labels import label_expr
    from flowsight.operators.sessions import sessionize

    named = packets.join(files.select("file_id", "file_name"), "file_id", "left")
    own = F.when(F.col("file_name").isNull(), F.col("file_id"))
    columns = [c for c in packets.columns if c != "file_id"]
    once = named.groupBy("file_name", own.alias("_unlisted"), *columns).agg(F.min("file_id").alias("file_id"))

    def labelled(rows: DataFrame, name: str) -> DataFrame:
        return sessionize(rows).select("session_id", "protocol", label_expr().alias(name), "packet_count")

    both = labelled(packets, "label_before").unionByName(labelled(once, "label_after"), allowMissingColumns=True)
    sessions = both.groupBy("session_id", "protocol").agg(
        F.max("label_before").alias("label_before"), F.max("label_after").alias("label_after"),
        F.sum(F.when(F.col("label_before").isNotNull(), F.col("packet_count")).otherwise(-F.col("packet_count"))).alias("removed"))
    return sessions.groupBy("label_before", "label_after").agg(
        F.count("*").alias("flows"), F.sum("removed").alias("frames_removed"))
