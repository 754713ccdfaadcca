"""Read `.warc` and `.warc.gz` files into a DataFrame with one row per record.

Spark lists the files and partitions them by size. Each task streams its files, holding one batch of
records in memory rather than a whole archive. Records are split by their Content-Length header, since
a payload may itself contain any record delimiter.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from staylytics.functions.workers import make_self_contained

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_no": pa.int64(),
        "record": pa.binary(),
        "error": pa.string(),
    }
)
_GZIP_MAGIC = b"\x1f\x8b"
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r\n")
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d+)[ \t]*\r\n", re.IGNORECASE
)
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**20
_BATCH_BYTES = 2**24


def _read_record(stream: BinaryIO, version_line: bytes) -> bytes:
    record = bytearray(version_line)
    while not record.endswith(_BLANK_LINE):
        if not (line := stream.readline(_READ_BYTES)):
            raise ValueError("The file ends inside a header")
        record += line
    if not (length_match := _CONTENT_LENGTH.search(record)):
        raise ValueError("A record has no Content-Length")
    record_length = len(record) + int(length_match[1])
    while len(record) < record_length:
        if not (chunk := stream.read(min(record_length - len(record), _READ_BYTES))):
            raise ValueError("The file ends inside a record")
        record += chunk
    return bytes(record + _BLANK_LINE)


def _iter_uncompressed_records(
    stream: BinaryIO,
) -> Iterator[tuple[bytes | None, str | None]]:
    is_resyncing = False
    while line := stream.readline(_READ_BYTES):
        if _VERSION_LINE.fullmatch(line):
            try:
                yield _read_record(stream, line), None
                is_resyncing = False
            except ValueError as error:
                yield None, str(error)
                is_resyncing = True
        elif line.strip() and not is_resyncing:
            yield None, "A record does not start with a WARC version"
            is_resyncing = True


def split_records(file: BinaryIO) -> Iterator[tuple[bytes | None, str | None]]:
    """Yield (bytes, None) for each record of a plain or gzip file, and (None, error) for each corrupt section."""
    stream = io.BufferedReader(file, _READ_BYTES)
    try:
        yield from _iter_uncompressed_records(
            gzip.open(stream) if stream.peek(2).startswith(_GZIP_MAGIC) else stream
        )
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield None, f"The compressed data is damaged: {error}"


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
        # Hadoop and Arrow use different URI schemes for S3.
        filesystem, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
        with filesystem.open_input_stream(path, compression=None) as file:
            for record_no, (record, error) in enumerate(split_records(file)):
                rows.append(
                    {
                        "file": uri,
                        "record_no": record_no,
                        "record": record,
                        "error": error,
                    }
                )
                buffered_bytes += len(record or error)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a path or glob into rows of `file`, `record_no` and uncompressed `record`, for `parse_records`.

    A corrupt section produces one row with a null `record` and an `error`. Reading resumes at the next record,
    except that a decompression error skips the rest of the file. Records are neither truncated nor deduplicated,
    and an empty file produces no rows. Executors open the files with PyArrow, using its credentials, not Hadoop's.
    """
    files = spark.read.format("binaryFile").load(path).select("_metadata.file_path")
    return files.mapInArrow(
        make_self_contained(_read_files), from_arrow_schema(_RECORD_SCHEMA)
    )
