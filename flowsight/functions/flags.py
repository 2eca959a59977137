"""Exact-string TCP flag classes.

Flags are matched as the decoder prints them ('0x' and four lowercase hex
digits), never as bit masks: an ECN SYN ('0x00c2') is not a SYN and a
RST-ACK ('0x0014') is not an ACK.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flag values that make up each class, as exact strings.
FLAG_CLASSES = {
    "syn": ["0x0002"],
    "ack": ["0x0010", "0x0011", "0x0012", "0x0018", "0x0019"],
    "fin": ["0x0001", "0x0011", "0x0019"],
    "rst": ["0x0004", "0x0014"],
    "psh": ["0x0018", "0x0019"],
    "synack": ["0x0012"],
    "bare_ack": ["0x0010"],
}

# The three flag values whose presence makes a complete handshake.
HANDSHAKE_FLAGS = ["0x0002", "0x0012", "0x0010"]


def is_flag_class(flags: Column, cls: str, classes: dict | None = None) -> Column:
    """True when ``flags`` is one of the class's exact values; NULL flags give false."""
    values = (classes or FLAG_CLASSES)[cls]
    return F.coalesce(flags.isin(values), F.lit(False))
