"""Two-way session keys and seeded hashes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def endpoint(ip: Column, port: Column) -> Column:
    """'ip:port', with a NULL port printed as 0."""
    return F.concat(ip, F.lit(":"), F.coalesce(port.cast("string"), F.lit("0")))


def session_key(src_ip: Column, src_port: Column, dst_ip: Column, dst_port: Column,
                protocol: Column) -> Column:
    """Two-way key 'a-b-protocol', the lower address (as binary text) first.

    Equal addresses never swap, so the two directions of such a connection
    get two keys. A NULL protocol prints as 0.
    """
    a = endpoint(src_ip, src_port)
    b = endpoint(dst_ip, dst_port)
    proto = F.coalesce(protocol.cast("string"), F.lit("0"))
    return F.when(src_ip < dst_ip, F.concat(a, F.lit("-"), b, F.lit("-"), proto)).otherwise(
        F.concat(b, F.lit("-"), a, F.lit("-"), proto)
    )


def md5_prefix_int(text: Column, digits: int = 8) -> Column:
    """The first ``digits`` hex digits of md5(text), read as a non-negative integer."""
    return F.conv(F.substring(F.md5(text), 1, digits), 16, 10).cast("bigint")
