"""Capture files: discovery, decoding and the per-file ingest report.

Decoding runs inside tasks (``mapInPandas``): a file's bytes in, its frames
out, with a status row per file so a bad file is reported rather than
failing the job. A large file in storage is split: one task reads its record
headers and gives byte ranges that cut no record, and other tasks decode one
range each, so no task ever holds the whole file.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsight.functions.pcap import FRAME_COLUMNS, CaptureError, decode_pcap, record_ranges
from flowsight.schemas import PACKETS

CAPTURE_FOLDERS = ("data/raw", "data/raw2")
CAPTURE_SUFFIX = ".pcap"
#: Larger files of storage folders are decoded in ranges of about this size.
RANGE_BYTES = 64 << 20

DECODED = T.StructType(
    list(PACKETS.fields)
    + [T.StructField("tcp_options_wscale", T.IntegerType()),
       T.StructField("is_status", T.BooleanType()),
       T.StructField("ok", T.BooleanType()),
       T.StructField("packets", T.LongType()),
       T.StructField("error", T.StringType())]
)


RANGES = ("file_id bigint, location string, first_frame bigint, begin bigint, end bigint, is_status boolean, "
          "ok boolean, packets bigint, error string")


def _discovered(files: DataFrame, folders: tuple[str, ...] | None, suffix: str = CAPTURE_SUFFIX) -> DataFrame:
    found = files.where(F.col("file_name").endswith(suffix))
    return found if folders is None else found.where(F.col("folder").isin(list(folders)))


def discover_captures(files: DataFrame, folders: tuple[str, ...] | None = CAPTURE_FOLDERS,
                      suffix: str = CAPTURE_SUFFIX) -> DataFrame:
    """Capture files directly in the capture folders whose name ends in ``suffix`` (case-sensitive).

    Nested folders are not searched. With ``folders`` None every file of the table counts, whatever its folder. ``path`` is folder/name and ``rank``
    orders files by path in binary order.
    """
    from pyspark.sql import Window

    found = _discovered(files, folders, suffix)
    path = F.concat(F.col("folder"), F.lit("/"), F.col("file_name"))
    listed = found.select("file_id", "folder", "file_name", "size_bytes", path.alias("path"))
    return listed.withColumn("rank", F.row_number().over(Window.orderBy("path", "file_id")).cast("int"))


def _status(file_id, ok: bool, packets: int, error: str | None, columns: list[str] | None = None) -> pd.DataFrame:
    row = {c: [None] for c in columns or DECODED.fieldNames()}
    row.update({"file_id": [file_id], "is_status": [True], "ok": [ok], "packets": [packets],
                "error": [error]})
    return pd.DataFrame(row)


def _as_decoded(frames: pd.DataFrame, file_id) -> pd.DataFrame:
    frames.insert(0, "file_id", file_id)
    frames["is_status"] = False
    frames["ok"] = None
    frames["packets"] = None
    frames["error"] = None
    return frames[DECODED.fieldNames()]


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for file_id, content in zip(batch["file_id"], batch["content"]):
            try:
                if content is None:
                    raise CaptureError("no content")
                frames = decode_pcap(bytes(content))
            except CaptureError as exc:
                yield _status(file_id, False, 0, str(exc))
                continue
            except Exception as exc:
                yield _status(file_id, False, 0, f"decoder failure: {exc}")
                continue
            if len(frames):
                yield _as_decoded(frames, file_id)
            yield _status(file_id, True, len(frames), None)


def _count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A status row per file, from its record headers alone."""
    columns = ["file_id", "is_status", "ok", "packets", "error"]
    for batch in batches:
        for file_id, content in zip(batch["file_id"], batch["content"]):
            view = memoryview(content)
            try:
                packets, _ = record_ranges(lambda at, n: view[at:at + n].tobytes(), len(view), len(view) + 1)
                yield _status(file_id, True, packets, None, columns)
            except CaptureError as exc:
                yield _status(file_id, False, 0, str(exc), columns)


def _open(location: str):
    """A file of any storage that Arrow knows, for reads at any place."""
    from pyarrow import fs

    scheme, rest = location.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem().open_input_file("/" + rest.lstrip("/"))
    host, path = rest.removeprefix("//").split("/", 1)
    store, root = fs.FileSystem.from_uri(f"{scheme}://{host}/")
    return store.open_input_file(f"{root.rstrip('/')}/{path}")


def _range_batches(range_bytes: int):
    """Byte ranges of every file, then its status; a file that is cut short gives no ranges."""
    columns = [c.split()[0] for c in RANGES.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_id, location in zip(batch["file_id"], batch["location"]):
                with _open(location) as file:
                    try:
                        packets, ranges = record_ranges(lambda at, n: file.read_at(n, at), file.size(), range_bytes)
                    except CaptureError as exc:
                        yield _status(file_id, False, 0, str(exc), columns)
                        continue
                if ranges:
                    found = pd.DataFrame(ranges, columns=["first_frame", "begin", "end"])
                    yield found.assign(file_id=file_id, location=location, is_status=False, ok=None, packets=None,
                                       error=None)[columns]
                yield _status(file_id, True, packets, None, columns)

    return run


def _decode_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            if row.is_status:
                yield _status(row.file_id, row.ok, row.packets, row.error)
                continue
            with _open(row.location) as file:
                begin, end = int(row.begin), int(row.end)
                frames = decode_pcap(file.read_at(24, 0) + file.read_at(end - begin, begin))
            frames["frame_number"] += int(row.first_frame) - 1
            yield _as_decoded(frames, row.file_id)


def decode_with_status(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Frames of every file plus one status row per file (``is_status``).

    Files with a ``location`` in storage that are larger than ``range_bytes`` are decoded range by range.
    """
    if "location" not in files.columns:
        return _decode_whole(files)
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large = files.where(F.col("size_bytes") > range_bytes).select("file_id", "location")
    # A fixed number of tasks: rows that only name ranges look small enough for one task.
    ranges = large.repartition(tasks, "file_id").mapInPandas(_range_batches(range_bytes), RANGES)
    split = ranges.repartition(tasks, "file_id", "begin").mapInPandas(_decode_ranges, DECODED)
    return _decode_whole(files.where(F.col("size_bytes") <= range_bytes)).unionByName(split)


def _decode_whole(files: DataFrame) -> DataFrame:
    # Files are dealt to tasks by size, whatever the layout of their table: large captures get a task of their own.
    return files.select("file_id", "content").repartition("file_id").mapInPandas(_decode_batches, DECODED)


def count_frames(files: DataFrame) -> DataFrame:
    """One status row per file as ``decode_with_status`` gives it, without decoding any frame."""
    return files.select("file_id", "content").mapInPandas(
        _count_batches, "file_id bigint, is_status boolean, ok boolean, packets bigint, error string")


def frames_of(decoded: DataFrame, with_wscale: bool = False) -> DataFrame:
    cols = [f.name for f in PACKETS.fields] + (["tcp_options_wscale"] if with_wscale else [])
    return decoded.where(~F.col("is_status")).select(*cols)


def report_of(decoded: DataFrame, listing: DataFrame) -> DataFrame:
    status = decoded.where(F.col("is_status")).select("file_id", "ok", "packets", "error")
    return listing.select("file_id", "file_name", F.col("size_bytes").alias("bytes")).join(
        status, "file_id", "inner").select("file_id", "file_name", "ok", "packets", "bytes", "error")


def counts_of(report: DataFrame) -> DataFrame:
    """How many captures of an ingest report decoded, how many failed, and the frames they gave."""
    return report.agg(F.count_if("ok").alias("decoded"), F.count_if(~F.col("ok")).alias("failed"),
                      F.coalesce(F.sum("packets"), F.lit(0)).alias("packets"))


def captures_with_content(files: DataFrame, folders: tuple[str, ...] | None = CAPTURE_FOLDERS) -> DataFrame:
    """Discovered capture files that carry their bytes, or lie in storage."""
    found = _discovered(files, folders)
    if "location" in files.columns:
        return found.select("file_id", "size_bytes", "location", "content")
    return found.select("file_id", "content").where(F.col("content").isNotNull())


def read_capture_folder(spark: SparkSession, folders: list[str], suffix: str = "*.pcap") -> DataFrame:
    """List capture files straight from storage folders (not recursive), as a file table.

    Gives file_id (a hash of the path), folder, file_name, size_bytes,
    modified_at and content, the same shape as a stored file listing, and
    each file's location.
    """
    existing = []
    from flowsight.storage import folder_exists

    for f in folders:
        if folder_exists(spark, f):
            existing.append(f)
    if not existing:
        return spark.createDataFrame([], "file_id bigint, folder string, file_name string, "
                                         "size_bytes bigint, modified_at timestamp, content binary, location string")
    raw = (spark.read.format("binaryFile").option("pathGlobFilter", suffix)
           .option("recursiveFileLookup", "false").load(existing))
    name = F.element_at(F.split("path", "/"), -1)
    return raw.select(
        F.xxhash64("path").alias("file_id"),
        F.regexp_replace(F.col("path"), "/[^/]*$", "").alias("folder"),
        name.alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        "content",
        F.col("path").alias("location"),
    )


__all__ = ["discover_captures", "decode_with_status", "count_frames", "frames_of", "report_of", "captures_with_content",
           "read_capture_folder", "FRAME_COLUMNS"]
