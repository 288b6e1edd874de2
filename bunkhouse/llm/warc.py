"""Write web pages to a deterministic, sharded WARC archive and read them back.

Pages are range-partitioned by id, and one task streams each sorted shard into files that roll over
by compressed size. Each file is written to a temporary path and renamed on completion, so task
retries are idempotent. Writing the manifest commits the archive, and readers open only the files
that the manifest lists.

Tasks open files with ``pyarrow.fs``, so the directory must be on HDFS, S3, GCS or a shared mount.
"""

import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    from_json,
    get,
    isnull,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bunkhouse.llm import warc_records as records
from bunkhouse.llm.rows import MEGABYTE, chunks, map_batches, quoted_col
from bunkhouse.operators.skew import lookup_join
from bunkhouse.storage import files
from bunkhouse.storage.scratch import materialized

_MANIFEST_SCHEMA = "file STRING, first_id BIGINT, last_id BIGINT, records BIGINT, bytes BIGINT, sha256 STRING"
_RECORD_SCHEMA = (
    "file STRING, page_id BIGINT, record_id STRING, record_type STRING, url STRING, refers_to STRING, "
    "payload_bytes BIGINT, payload_digest STRING, payload BINARY"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 16
_MAX_SHARDS = 100_000


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    *,
    captured_at: datetime,
    id_column: str = "page_id",
    url: str = "url",
    payload: str = "html",
    revisit_bytes: int = 0,
    file_bytes: int = 1024 * MEGABYTE,
    shard_bytes: int = 32 * MEGABYTE,
) -> DataFrame:
    """Write one record per page to a new ``archive_dir`` and return the manifest, with one row per file.

    Payloads of at least ``revisit_bytes`` are deduplicated: the lowest id gets a ``response`` and its
    duplicates get a ``revisit`` that refers to it. The target shard size is ``shard_bytes``, increased
    if it would produce over 100,000 shards. No file exceeds ``file_bytes`` unless a single record does.
    ``captured_at`` is the timestamp of all records, treated as UTC if it is timezone-naive.

    Text payloads are stored as UTF-8, and null payloads as empty. Characters that are invalid in a URI
    are percent-encoded, and a missing URL becomes ``about:blank``. Null ids sort first. Rows with the same
    id, URL and payload are written once. Other columns are ignored, and empty input gives an empty manifest.
    """
    spark = pages.sparkSession
    if files.list_entries(spark, archive_dir):
        raise FileExistsError(f"{archive_dir} is not empty.")
    payload_col = coalesce(quoted_col(payload).cast("binary"), lit(b""))
    normalized_df = pages.select(
        quoted_col(id_column).cast("long").alias("id"),
        make_valid_utf8(quoted_col(url)).alias("url"),
        payload_col.alias("payload"),
        # Compare payloads by SHA-256, because SHA-1 is vulnerable to collision attacks.
        unhex(sha2(payload_col, 256)).alias("identity"),
    )
    captured_at_utc = (
        captured_at.astimezone(timezone.utc) if captured_at.tzinfo else captured_at
    )
    writer = _ShardWriter(
        files.qualify_path(spark, archive_dir),
        f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}",
        file_bytes,
    )
    with materialized(
        normalized_df.select("id", "url", "identity", length("payload").alias("size"))
    ) as metadata_df:
        boundaries = _compute_shard_boundaries(metadata_df, shard_bytes)
        # Each revisit marker row sorts immediately before its page, so payloads are shuffled only once.
        sorted_df = (
            normalized_df.unionByName(
                _find_revisits(metadata_df.where(col("size") >= revisit_bytes)),
                allowMissingColumns=True,
            )
            .withColumn("shard", _range_partition_id(col("id"), boundaries))
            .repartitionById(len(boundaries) + 1, "shard")
            .sortWithinPartitions("id", "url", "identity", isnull("original"))
        )
        with files.publishing(spark, archive_dir) as staging_dir:
            map_batches(sorted_df, writer.write, _MANIFEST_SCHEMA).write.parquet(
                f"{staging_dir}/manifest"
            )
    return read_manifest(spark, archive_dir)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return ``file``, ``first_id``, ``last_id``, ``records``, ``bytes`` and ``sha256`` for each committed file."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{archive_dir}/manifest")


def read_archive(
    spark: SparkSession, archive_dir: str, *, payloads: bool = True
) -> DataFrame:
    """Return one row per response or revisit record. A missing, truncated or corrupt file fails the job.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, even for a revisit, whose
    ``refers_to`` is the ``record_id`` of the original response. ``payload`` is null for revisits, and
    for all records if ``payloads`` is false.
    """
    archive_uri = files.qualify_path(spark, archive_dir)
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(
        manifest_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for entry in chain.from_iterable(
            batch.to_pylist() for batch in manifest_batches
        ):
            for row in _read_file(archive_uri, entry["file"], entry["records"]):
                rows.append(row if payloads else row | {"payload": None})
                batch_bytes += _HEADER_BYTES + row["payload_bytes"]
                if batch_bytes >= 8 * MEGABYTE:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    manifest_df = read_manifest(spark, archive_dir)
    return map_batches(
        manifest_df.repartitionByRange(max(1, manifest_df.count()), "file"),
        read_partition,
        _RECORD_SCHEMA,
    )


def _compute_shard_boundaries(metadata_df: DataFrame, shard_bytes: int) -> list[int]:
    """Return the starting id of every shard after the first.

    Spark's range partitioner samples per partition. This samples pages by hash, weighted by size, and
    uses every sixteenth sample as a boundary, so the shards are independent of the input partitioning.
    """
    weight = col("size").cast("long") + _HEADER_BYTES
    total_bytes = metadata_df.agg(F.sum(weight)).first()[0] or 0
    sample_interval = (
        max(shard_bytes, total_bytes // _MAX_SHARDS) // _SAMPLES_PER_SHARD + 1
    )
    sampled_ids_df = (
        metadata_df.where(pmod(xxhash64("id"), sample_interval) < weight)
        .select("id")
        .dropna()
        .distinct()
    )
    return sorted(sampled_ids_df.toArrow()["id"].to_pylist())[
        _SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD
    ]


def _range_partition_id(key: Column, boundaries: list[int]) -> Column:
    """Count the boundaries less than or equal to ``key`` using binary search."""
    boundary_array = from_json(lit(str(boundaries)), "ARRAY<BIGINT>")
    strides = lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)])

    def advance_index(index: Column, stride: Column) -> Column:
        return when(
            get(boundary_array, index + stride - 1) <= key, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance_index)


def _find_revisits(metadata_df: DataFrame) -> DataFrame:
    """Return the pages with a duplicate payload, with ``original`` identifying its first occurrence."""
    page_key = struct("id", "url")
    originals_df = metadata_df.groupBy("identity").agg(
        F.min(page_key).alias("original"), count("*").alias("copies")
    )
    joined_df = lookup_join(
        metadata_df,
        originals_df.where("copies > 1"),
        "identity",
        spread_by=["id", "url"],
    )
    return joined_df.where(page_key != col("original")).select(
        "id", "url", "identity", "original"
    )


class _Record(NamedTuple):
    page_id: int | None
    content: bytes


@dataclass(frozen=True)
class _ShardWriter:
    folder: str
    date: str
    file_bytes: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write a sorted partition to WARC files and yield their manifest entries."""
        rows = chain.from_iterable(
            chunk.to_pylist() for chunk in chunks(batches, "payload", 4 * MEGABYTE)
        )
        for shard_id, shard_rows in groupby(rows, itemgetter("shard")):
            page_records = (
                self._record(page_rows)
                for _, page_rows in groupby(
                    shard_rows, itemgetter("id", "url", "identity")
                )
            )
            for file_name, group in groupby(
                self._rolled(shard_id, page_records), itemgetter(0)
            ):
                yield self._commit(file_name, (record for _, record in group))

    def _record(self, page_rows: Iterator[dict]) -> _Record:
        """Build a page's WARC record from its optional revisit marker and its data row."""
        first_row = next(page_rows)
        original = first_row["original"]
        page = next(
            row for row in chain([first_row], page_rows) if row["payload"] is not None
        )
        payload = page["payload"]
        fields = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": records.record_id(
                self.date, page["id"], page["url"], page["identity"]
            ),
            "WARC-Date": self.date,
            "WARC-Target-URI": records.encode_target_uri(page["url"]),
            "WARC-Payload-Digest": records.digest(payload),
            "Content-Type": "application/http; msgtype=response",
        }
        if page["id"] is not None:
            fields["Page-ID"] = page["id"]
        if original:
            fields |= {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": records.record_id(
                    self.date, original["id"], original["url"], page["identity"]
                ),
                "WARC-Refers-To-Target-URI": records.encode_target_uri(original["url"]),
                "WARC-Refers-To-Date": self.date,
            }
        http_headers = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(payload),
        }
        block = records.format_header(b"HTTP/1.1 200 OK", http_headers) + (
            b"" if original else payload
        )
        return _Record(page["id"], records.build_compressed_record(fields, block))

    def _opening_record(self, file_name: str) -> bytes:
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": records.record_id(self.date, file_name),
            "WARC-Date": self.date,
            "WARC-Filename": file_name,
            "Content-Type": "application/warc-fields",
        }
        return records.build_compressed_record(
            fields, b"software: bunkhouse\r\nformat: WARC File Format 1.1\r\n"
        )

    def _rolled(
        self, shard_id: int, page_records: Iterable[_Record]
    ) -> Iterator[tuple[str, _Record]]:
        """Yield ``(file_name, record)`` pairs, rolling over to a new file at the size limit."""
        file_count, file_name, remaining_bytes = 0, "", 0
        for record in page_records:
            if len(record.content) > remaining_bytes:
                file_name = f"{shard_id:06d}-{file_count:05d}.warc.gz"
                file_count = file_count + 1
                remaining_bytes = self.file_bytes - len(self._opening_record(file_name))
            remaining_bytes -= len(record.content)
            yield file_name, record

    def _commit(
        self, file_name: str, page_records: Iterator[_Record]
    ) -> pa.RecordBatch:
        file_system, archive_dir = _resolve_filesystem(self.folder)
        temp_path = f"{archive_dir}/_{file_name}.{uuid4().hex}.open"
        warcinfo = self._opening_record(file_name)
        first_record = next(page_records)
        checksum, record_count = sha256(warcinfo), 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=MEGABYTE
        ) as stream:
            bytes_written = stream.write(warcinfo)
            for last_record in chain([first_record], page_records):
                bytes_written += stream.write(last_record.content)
                checksum.update(last_record.content)
                record_count += 1
        file_system.move(temp_path, f"{archive_dir}/{file_name}")
        stats = {
            "first_id": first_record.page_id,
            "last_id": last_record.page_id,
            "records": record_count,
            "bytes": bytes_written,
        }
        columns = {
            column: pa.array([value], pa.int64()) for column, value in stats.items()
        }
        return pa.record_batch(
            {"file": [file_name], **columns, "sha256": [checksum.hexdigest()]}
        )


def _read_file(archive_uri: str, file_name: str, expected_count: int) -> Iterator[dict]:
    file_system, archive_dir = _resolve_filesystem(archive_uri)
    record_count = 0
    with file_system.open_input_stream(
        f"{archive_dir}/{file_name}", compression=None, buffer_size=MEGABYTE
    ) as stream:
        for fields, block in records.read_records(stream):
            if fields["warc-type"] == "warcinfo":
                continue
            http_message = io.BytesIO(block)
            http_message.readline()
            http_headers = records.read_header_fields(http_message)
            record_count += 1
            yield {
                "file": file_name,
                "page_id": int(fields["page-id"]) if "page-id" in fields else None,
                "record_id": fields["warc-record-id"],
                "record_type": fields["warc-type"],
                "url": fields["warc-target-uri"],
                "refers_to": fields.get("warc-refers-to"),
                "payload_bytes": int(http_headers["content-length"]),
                "payload_digest": fields["warc-payload-digest"],
                "payload": (
                    http_message.read() if fields["warc-type"] == "response" else None
                ),
            }
    if record_count != expected_count:
        raise ValueError(
            f"{file_name} holds {record_count} records, but the manifest lists {expected_count}."
        )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe=":/@"))
