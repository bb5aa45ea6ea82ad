"""Monthly trip zip archives read straight from storage.

Each archive is one binary file; one task expands it, streaming its members'
records in bounded chunks, so archives spread over the cluster while no task
holds more than one archive and one chunk. Records are read as CSV, by
position, into the columns of the landed line table.
"""

from __future__ import annotations

import csv
import io
import posixpath
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velodata.schema import TRIP_CSV_COLUMNS

KEYS = ["archive", "member", "line_no"]
COORDINATES = ["start_lat", "start_lng", "end_lat", "end_lng"]
CHUNK_LINES = 50_000


def _chunk(rows: list[tuple]) -> pa.RecordBatch:
    names = [*KEYS, *TRIP_CSV_COLUMNS]
    return pa.record_batch([pa.array(column, pa.int64() if name == "line_no" else pa.string())
                            for name, column in zip(names, zip(*rows))], names)


def _records(archive: zipfile.ZipFile, member: str) -> Iterator[tuple[int, list[str | None]]]:
    """Numbered records of a member, with exactly 13 fields; its header is number 1 and left out."""
    width = len(TRIP_CSV_COLUMNS)
    with archive.open(member) as raw:
        text = io.TextIOWrapper(raw, encoding="utf-8", errors="replace", newline="")
        for number, fields in enumerate(csv.reader(text), start=1):
            if number == 1 and fields[:1] == TRIP_CSV_COLUMNS[:1]:
                continue
            yield number, [f or None for f in fields[:width]] + [None] * (width - len(fields))


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # A field may be as long as its member.
    csv.field_size_limit(2 ** 31 - 1)
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            # Read in place: an archive is large, and a copy would double what the task holds.
            with zipfile.ZipFile(pa.BufferReader(content.as_buffer())) as zf:
                rows = []
                for info in zf.infolist():
                    if info.is_dir():
                        continue
                    for number, fields in _records(zf, info.filename):
                        rows.append((posixpath.basename(path), info.filename, number, *fields))
                        if len(rows) >= CHUNK_LINES:
                            yield _chunk(rows)
                            rows = []
                if rows:
                    yield _chunk(rows)


def archive_lines(spark: SparkSession, folder: str, name_start: str = "") -> DataFrame:
    """Every record of every member of the folder's zip archives, like the landed line table.

    ``name_start``, such as a month's YYYYMM, leaves other archives unread. An
    empty field, quoted or not, is NULL. Members that are no CSV files are
    kept, junk included, so that reports can list what the ingest skips.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", f"{name_start}*.zip").load(folder)
    schema = ", ".join([f"{KEYS[0]} string, {KEYS[1]} string, {KEYS[2]} bigint",
                        *[f"{c} string" for c in TRIP_CSV_COLUMNS]])
    fields = files.select("path", "content").mapInArrow(_expand, schema)
    return fields.withColumns({c: F.col(c).try_cast("double") for c in COORDINATES})


def archive_months(spark: SparkSession, folder: str) -> list[tuple[int, int]]:
    """The file months that the archives' names start with, in order: at most twelve a year."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)
    month = F.regexp_extract("path", r"/(\d{6})[^/]*$", 1)
    found = files.select(month.alias("month")).where("month <> ''").distinct().collect()
    return sorted((int(r["month"][:4]), int(r["month"][4:])) for r in found)
