"""Tests that validate WARC archives by parsing their raw bytes. All corrupt files are synthetic."""

import gzip
import random
import zlib
from base64 import b32encode
from datetime import datetime
from hashlib import sha1, sha256

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException

from bunkhouse.llm.queries import archived_pages
from bunkhouse.llm.warc import read_archive, write_archive
from tests.comparing import sorted_rows
from tests.llm.corpora import generate_text

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
SMALL_FILE_OPTIONS = {
    "captured_at": datetime(2024, 3, 10),
    "file_bytes": 4000,
    "shard_bytes": 30_000,
}
PAGES = [
    (n, f"http://a.example/{n}", generate_text(random.Random(n * (n % 3 > 0)), 60))
    for n in range(150)
]


def base32_sha1(content):
    return b32encode(sha1(content).digest()).decode()


def read_warc_records(path):
    """Yield the WARC header fields and content block of each gzip member."""
    remaining = path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        yield dict(
            line.split(": ", 1) for line in header.decode().split("\r\n")[1:]
        ), block[:-4]
        remaining = decompressor.unused_data


@pytest.mark.parametrize("corpus", ["sample_dir", "odd_corpus"])
def test_pages_round_trip_as_response_or_revisit_records(request, strained, corpus):
    data_dir = request.getfixturevalue(corpus)
    first_id_by_payload = {}
    expected = []
    for page in (
        pq.read_table(f"{data_dir}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        payload = (page["html"] or "").encode()
        type_and_ref = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page["page_id"])
        expected.append(
            (page["page_id"], len(payload), base32_sha1(payload), *type_and_ref)
        )
    assert sorted_rows(archived_pages(strained, data_dir)) == expected


def test_files_are_sorted_size_limited_well_formed_and_in_manifest(strained, tmp_path):
    manifest = write_archive(
        strained.createDataFrame(PAGES[::-1], PAGE_SCHEMA),
        str(tmp_path),
        **SMALL_FILE_OPTIONS,
    )
    paths = sorted(tmp_path.glob("*.warc.gz"))
    assert sorted_rows(manifest, "file", "bytes", "sha256") == [
        (path.name, path.stat().st_size, sha256(path.read_bytes()).hexdigest())
        for path in paths
    ]
    assert len(paths) > len({path.name[:6] for path in paths}) > 2 and not list(
        tmp_path.glob("_*")
    )
    assert all(
        path.stat().st_size <= SMALL_FILE_OPTIONS["file_bytes"] for path in paths
    )
    assert all(
        next(read_warc_records(path))[0]["WARC-Filename"] == path.name for path in paths
    )

    records = [record for path in paths for record in list(read_warc_records(path))[1:]]
    for (page_id, url, html), (fields, block) in zip(PAGES, records, strict=True):
        is_revisit = page_id > 0 and page_id % 3 == 0
        assert (
            fields["WARC-Target-URI"] == url
            and fields["WARC-Date"] == "2024-03-10T00:00:00Z"
        )
        assert (fields["Content-Length"], fields["WARC-Block-Digest"]) == (
            str(len(block)),
            f"sha1:{base32_sha1(block)}",
        )
        assert fields.get("WARC-Refers-To") == (
            records[0][0]["WARC-Record-ID"] if is_revisit else None
        )
        assert block.partition(b"\r\n\r\n")[2] == (b"" if is_revisit else html.encode())


def test_output_bytes_are_independent_of_partitioning_and_duplicate_rows(
    spark, strained, tmp_path
):
    write_archive(
        spark.createDataFrame(PAGES, PAGE_SCHEMA),
        str(tmp_path / "first"),
        **SMALL_FILE_OPTIONS,
    )
    write_archive(
        strained.createDataFrame(PAGES * 2, PAGE_SCHEMA).repartition(7),
        str(tmp_path / "100% second"),
        **SMALL_FILE_OPTIONS,
    )
    first, second = (
        {path.name: path.read_bytes() for path in archive_dir.glob("*.gz")}
        for archive_dir in tmp_path.iterdir()
    )
    assert first and first == second


def test_edge_case_pages_round_trip_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    long_html = "🌱\r\n\r\nWARC/1.1\r\n" * 100_000
    pages = [
        (None, None, None),
        (1, "http://a.example/é b\r\nX: y", ""),
        (2, "", long_html),
        (2, "u", "ab"),
        (3, "u", long_html),
    ]
    pages_df = spark.createDataFrame(pages, PAGE_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS id", "3 AS shard"
    )
    write_archive(pages_df, str(tmp_path), revisit_bytes=3, **SMALL_FILE_OPTIONS)
    assert sorted_rows(
        read_archive(spark, str(tmp_path)).fillna(-1),
        "page_id",
        "url",
        "payload_bytes",
        "payload",
    ) == [
        (-1, "about:blank", 0, b""),
        (1, "http://a.example/%C3%A9%20b%0D%0AX:%20y", 0, b""),
        (2, "about:blank", len(long_html.encode()), long_html.encode()),
        (2, "u", 2, b"ab"),
        (3, "u", len(long_html.encode()), None),
    ]


def test_failed_write_leaves_no_archive_and_non_empty_directory_is_rejected(
    spark, tmp_path
):
    failing_df = spark.range(9).selectExpr(
        "id AS page_id", "'u' AS url", "if(id < 8, 'a', raise_error('late')) AS html"
    )
    with pytest.raises(PySparkException, match="late"):
        write_archive(failing_df, str(tmp_path), **SMALL_FILE_OPTIONS)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_archive(spark, str(tmp_path))
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_archive(failing_df, str(tmp_path), **SMALL_FILE_OPTIONS)


def test_reads_only_files_in_manifest_and_detects_corruption(spark, tmp_path):
    write_archive(
        spark.createDataFrame(PAGES[:3], PAGE_SCHEMA),
        str(tmp_path),
        **SMALL_FILE_OPTIONS,
    )
    (path,) = tmp_path.glob("*.warc.gz")
    (tmp_path / "stray.warc.gz").write_bytes(path.read_bytes())
    assert read_archive(spark, str(tmp_path)).count() == 3
    content = gzip.decompress(path.read_bytes())
    altered = content.replace(b"200 OK", b"200 KO")
    truncated = content.rpartition(b"WARC/1.1")[0]
    for corrupted, message in ((altered, "damaged"), (truncated, "lists 3")):
        path.write_bytes(gzip.compress(corrupted))
        with pytest.raises(PySparkException, match=message):
            read_archive(spark, str(tmp_path)).count()
