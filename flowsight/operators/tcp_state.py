"""Connection-dependent TCP fields: scaled windows and relative sequence numbers.

A port pair can be used again, so its frames are first told apart by
connection: a new one begins at each SYN that is not sent again. Per
connection and direction the first sequence number seen is the base of
relative numbering, and the window-scale shift offered in the handshake
scales every later window of that direction when both sides offered one.

One connection can hold a large share of all frames. Frames are therefore
dealt out in ranges of frame numbers; only the count of new connections and
the facts of each connection are carried from range to range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsight.functions.ranking import running_position

#: The TCP standard reads larger shifts as this one.
MOST_SHIFT = 14
#: Frame numbers in one range.
RANGE = 100_000
_PAIR = ["file_id", "_low", "_high"]


def _connections(tcp: DataFrame) -> DataFrame:
    """TCP frames with the two ends of their port pair, and the number of their connection among those of the pair."""
    source, target = F.concat_ws(" ", "ip_src", "tcp_srcport"), F.concat_ws(" ", "ip_dst", "tcp_dstport")
    tcp = tcp.withColumns({"_low": F.least(source, target), "_high": F.greatest(source, target), "_up": source <= target,
                           "_range": F.floor(F.col("frame_number") / RANGE)})
    syn = F.col("tcp_flags") == "0x0002"
    sent = Window.partitionBy(*_PAIR, "_up", "tcp_seq").orderBy("frame_number")
    first = tcp.where(syn).withColumn("_starts", (F.row_number().over(sent) == 1).cast("int"))
    marked = first.unionByName(tcp.where(F.coalesce(~syn, F.lit(True))).withColumn("_starts", F.lit(0)))
    counted = running_position(marked, _PAIR, F.col("_range"), ["frame_number", F.desc("_starts")],
                               weight=F.col("_starts"), out="_before")
    return counted.withColumn("_number", F.col("_before") + F.col("_starts")).drop("_before", "_starts")


def _facts(frames: DataFrame) -> DataFrame:
    """Base sequence number and window shift of both directions, once for every range that a connection has frames in."""
    syn_like = F.col("tcp_flags").isin("0x0002", "0x0012")

    def of(up: bool) -> list[Column]:
        own, name = F.col("_up") == up, "up" if up else "down"
        return [F.min_by(F.when(own, F.col("tcp_seq")), F.when(own, F.col("frame_number"))).alias(f"_base_{name}"),
                F.max(F.when(own & syn_like, F.col("tcp_options_wscale"))).alias(f"_shift_{name}")]

    key = [*_PAIR, "_number"]
    facts = frames.groupBy(*key).agg(*of(True), *of(False))
    return frames.select(*key, "_range").distinct().join(facts, key)


def resolve_tcp_state(frames: DataFrame) -> DataFrame:
    """Frames with relative sequence and acknowledgement numbers and scaled windows; other frames stay as they are.

    Acknowledgement numbers count from the other direction's base, and are 0 where that direction was not seen or the
    frame opens a connection. TCP frames without addresses belong to no connection: their sequence number is NULL.
    ``frames`` has the packet columns and ``tcp_options_wscale``, which the result lacks. It is read several times, so
    it should be a stored table.
    """
    columns = [c for c in frames.columns if c != "tcp_options_wscale"]
    tcp = F.col("tcp_seq").isNotNull()
    addressed = tcp & F.col("ip_src").isNotNull() & F.col("ip_dst").isNotNull()
    found = _connections(frames.where(addressed))
    found = found.join(_facts(found), [*_PAIR, "_number", "_range"])

    def by_side(own: str, other: str) -> Column:
        return F.when(F.col("_up"), F.col(own)).otherwise(F.col(other))

    base, peer_base = by_side("_base_up", "_base_down"), by_side("_base_down", "_base_up")
    shift = F.when(F.col("_shift_up").isNotNull() & F.col("_shift_down").isNotNull(), by_side("_shift_up", "_shift_down"))
    flags = F.coalesce("tcp_flags", F.lit(""))
    scaled = F.col("tcp_window_size").cast("bigint") * F.pow(F.lit(2), F.least(shift, F.lit(MOST_SHIFT))).cast("bigint")
    wrapped = F.lit(1 << 32)
    resolved = found.withColumns({
        "tcp_window_size": F.when(shift.isNotNull() & ~flags.isin("0x0002", "0x0012"), scaled.cast("int")).otherwise(F.col("tcp_window_size")),
        "tcp_seq": F.pmod(F.col("tcp_seq") - base, wrapped),
        "tcp_ack": F.when(peer_base.isNotNull() & (flags != "0x0002"), F.pmod(F.col("tcp_ack") - peer_base, wrapped)).otherwise(0),
    })
    others = frames.where(~addressed).withColumns({
        "tcp_ack": F.when(tcp, F.lit(0).cast("bigint")).otherwise(F.col("tcp_ack")), "tcp_seq": F.lit(None).cast("bigint")})
    return resolved.select(*columns).unionByName(others.select(*columns))
