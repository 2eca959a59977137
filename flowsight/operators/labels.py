"""Rule labels for sessions: the first matching rule of an ordered list."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    rule_id: str
    label: str
    meaning: str
    condition: object  # callable(dict of columns) -> Column; None for the default rule


def _cols():
    return {
        "hs": F.col("handshake_complete"),
        "close": F.col("proper_close"),
        "n": F.col("packet_count"),
        "d": F.col("duration"),
        "syn": F.col("syn_count"),
        "rst": F.col("rst_count"),
        "rate": F.try_divide(F.col("packet_count").cast("double"), F.col("duration")),
    }


# The ordered threat rules. Ranges are inclusive; a condition on NULL fails.
RULES = [
    Rule("R1", "malicious", "port scan", lambda c: ~c["hs"] & (c["syn"] > 0) & (c["n"] < 10)),
    Rule("R2", "malicious", "command-and-control-like",
         lambda c: ~c["hs"] & (c["syn"] == 0) & (c["n"] > 100) & (c["d"] > 60)),
    Rule("R3", "malicious", "bulk transfer", lambda c: (c["n"] > 10000) & (c["d"] > 0)),
    Rule("R4", "malicious", "reset", lambda c: (c["rst"] > 0) & (c["n"] < 5)),
    Rule("R5", "suspicious", "mid-stream, medium",
         lambda c: ~c["hs"] & (c["syn"] == 0) & c["n"].between(50, 100)),
    Rule("R6", "suspicious", "very long", lambda c: c["hs"] & (c["d"] > 3600) & (c["n"] > 1000)),
    Rule("R7", "suspicious", "high rate", lambda c: c["hs"] & (c["rate"] > 500)),
    Rule("R8", "suspicious", "mid-stream, small",
         lambda c: ~c["hs"] & (c["syn"] == 0) & c["n"].between(10, 50)),
    Rule("R9", "benign", "clean",
         lambda c: c["hs"] & c["close"] & c["d"].between(0.1, 600) & c["n"].between(5, 1000)),
    Rule("R10", "benign", "short clean", lambda c: c["hs"] & c["n"].between(3, 50) & (c["d"] < 10)),
    Rule("R11", "background", "single packet", lambda c: c["n"] == 1),
    Rule("R12", "background", "short incomplete",
         lambda c: ~c["hs"] & c["n"].between(2, 5) & (c["d"] < 1)),
    Rule("R13", "suspicious", "default", None),
]


def _first_match(rules: list[Rule], pick) -> Column:
    cols = _cols()
    expr = None
    default = None
    for rule in rules:
        if rule.condition is None:
            default = F.lit(pick(rule))
            continue
        cond = rule.condition(cols)
        expr = F.when(cond, F.lit(pick(rule))) if expr is None else expr.when(cond, F.lit(pick(rule)))
    return expr.otherwise(default) if expr is not None else default


def label_expr(rules: list[Rule] = RULES) -> Column:
    return _first_match(rules, lambda r: r.label)


def rule_id_expr(rules: list[Rule] = RULES) -> Column:
    return _first_match(rules, lambda r: r.rule_id)


def label_flows(sessions: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """flow_id, label and the id of the rule that gave it, per session."""
    return sessions.select(
        F.col("session_id").alias("flow_id"),
        label_expr(rules).alias("label"),
        rule_id_expr(rules).alias("rule_id"),
    )


def with_labels(sessions: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Sessions with their label and rule id as extra columns (no join needed)."""
    return sessions.withColumn("label", label_expr(rules)).withColumn("rule_id", rule_id_expr(rules))


def rules_table(spark, rules: list[Rule] = RULES) -> DataFrame:
    """The rule list as a small table: rule_id, label, meaning, position."""
    return spark.createDataFrame(
        [(r.rule_id, r.label, r.meaning, i + 1) for i, r in enumerate(rules)],
        "rule_id string, label string, meaning string, position int",
    )
