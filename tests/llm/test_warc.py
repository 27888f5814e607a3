import base64
import gzip
import hashlib
import shutil
from dataclasses import replace

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, generate_text
from tickmart.llm import queries, warc
from tickmart.llm.warc import ArchiveLayout, read_archive, write_archive
from tickmart.sources import files

SMALL_LAYOUT = ArchiveLayout(shard_bytes=60_000, file_bytes=5_000)
PAGES = [
    (n, f"https://host{n % 7}.example/{n}", f"<p>{generate_text(n % 50, 200)}</p>")
    for n in range(80)
]
PAGES += [
    (100, None, None),
    (101, "https://a.example/é \r\nWARC-Type: evil", ""),
    (102, "https://a.example/long", generate_text(102, 40_000)),
    (103, "", "\r\n\r\nWARC/1.1\r\n\x00😀"),
    (104, "https://a.example/twice", "twice"),
    (104, "https://a.example/twice", "twice"),
    (104, "https://a.example/other", "same id"),
    (None, "https://a.example/nameless", "twice"),
]


def make_pages_df(spark, rows=PAGES):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return pages_df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "original", "bytes"], F.lit("own"))
    )


def read_archives(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    sample_df = queries.read_table(spark, sample_dir, "pages")
    sample_df.unionByName(make_pages_df(spark), True).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    result_df = queries.archive_pages(spark, str(tmp_path))
    assert_matches_sql(
        result_df, queries.get_reference_sql("archive_pages"), str(tmp_path)
    )


def test_payloads_round_trip_through_sorted_size_limited_files(spark, tmp_path):
    layout = replace(SMALL_LAYOUT, revisit_min_bytes=10**9)
    manifest = write_archive(make_pages_df(spark), str(tmp_path), layout).collect()
    records_df = read_archive(spark, str(tmp_path))
    expected = [(page_id, (html or "").encode()) for page_id, _, html in PAGES]
    assert_same_rows(records_df.select("page_id", "payload"), expected)
    file_sizes = {
        name: len(content) for name, content in read_archives(tmp_path).items()
    }
    assert {entry.file: entry.bytes for entry in manifest} == file_sizes
    assert len(manifest) > len({entry.shard for entry in manifest}) > 2
    assert all(
        entry.bytes <= layout.file_bytes or entry.records == 1 for entry in manifest
    )
    lines = gzip.decompress(b"".join(read_archives(tmp_path).values())).split(b"\r\n")
    urls = [line for line in lines if line.startswith(b"WARC-Target-URI: https://host")]
    assert urls == sorted(urls) and b"WARC-Type: evil" not in lines
    assert records_df.select("record_id").distinct().count() == len(PAGES)


def test_reference_parser_reads_records_sorted_by_full_url(spark, tmp_path):
    rows = [
        (n, f"https://a.example/{'x' * 300}/{9 - n}", f"é{n % 7}") for n in range(10)
    ]
    write_archive(
        make_pages_df(spark, rows),
        str(tmp_path),
        replace(SMALL_LAYOUT, shard_bytes=2_000),
    )
    remaining = gzip.decompress(b"".join(read_archives(tmp_path).values()))
    records = []
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        records.append(
            [
                fields[f"WARC-{name}"]
                for name in ("Target-URI", "Type", "Payload-Digest")
            ]
        )
        remaining = remaining[int(fields["Content-Length"]) + 4 :]
    digests = {
        html: base64.b32encode(hashlib.sha1(html.encode()).digest())
        for *_, html in rows
    }
    assert records == [
        [
            url,
            "revisit" if page_id < 3 else "response",
            f"sha1:{digests[html].decode()}",
        ]
        for page_id, url, html in reversed(rows)
    ]


def test_translates_hadoop_schemes_and_rejects_unknown_schemes(spark, monkeypatch):
    monkeypatch.setattr(files, "qualified", lambda _, path: path)
    with pytest.raises(ValueError, match="cannot open made-up://"):
        warc._resolve_arrow_uri(spark, "made-up://store/archive")
    monkeypatch.setattr(files, "arrow_reaches", lambda _: True)
    assert (
        warc._resolve_arrow_uri(spark, "s3a://made-up/archive")
        == "s3://made-up/archive"
    )
    assert (
        warc._resolve_arrow_uri(spark, "wasbs://a@b.example/c")
        == "abfss://a@b.example/c"
    )


def test_output_bytes_are_independent_of_row_order_and_partitioning(spark, tmp_path):
    write_archive(make_pages_df(spark), str(tmp_path / "one"), SMALL_LAYOUT)
    write_archive(
        make_pages_df(spark, PAGES[::-1]).repartition(7),
        str(tmp_path / "two"),
        SMALL_LAYOUT,
    )
    assert read_archives(tmp_path / "one") == read_archives(tmp_path / "two")


def test_heavily_duplicated_row_is_distributed_across_shards(spark, tmp_path):
    skewed_df = make_pages_df(
        spark, PAGES[:5] + [(200, "https://a.example/hot", "again")] * 17_000
    )
    manifest_df = write_archive(
        skewed_df, str(tmp_path), ArchiveLayout(shard_bytes=1 << 20)
    )
    assert (
        max(
            record_count
            for _, record_count in manifest_df.groupBy("shard").sum("records").collect()
        )
        < 4_000
    )
    hot_records = read_archive(spark, str(tmp_path)).filter("page_id = 200")
    hot_records = hot_records.groupBy("record_type", "refers_to")
    counts_df = hot_records.agg(F.count("*"), F.count_distinct("record_id"))
    assert_same_rows(
        counts_df, [("response", None, 1, 1), ("revisit", 200, 16_999, 16_999)]
    )


def test_interrupted_write_is_not_readable_and_can_be_retried(spark, tmp_path):
    complete_dir = tmp_path / "whole"
    partial_dir = tmp_path / "stopped"
    write_archive(make_pages_df(spark), str(complete_dir), SMALL_LAYOUT)
    shutil.copytree(
        complete_dir, partial_dir, ignore=shutil.ignore_patterns("manifest", "00001-*")
    )
    with pytest.raises(FileNotFoundError):
        read_archive(spark, str(partial_dir))
    write_archive(make_pages_df(spark), str(partial_dir), SMALL_LAYOUT)
    assert read_archives(partial_dir) == read_archives(complete_dir) and not list(
        partial_dir.glob("_unfinished/*")
    )
    with pytest.raises(FileExistsError):
        write_archive(make_pages_df(spark), str(partial_dir), SMALL_LAYOUT)


def test_detects_corrupted_payload(spark, tmp_path):
    write_archive(make_pages_df(spark, PAGES[:3]), str(tmp_path))
    (path,) = tmp_path.glob("*.warc.gz")
    # The payload is corrupted on purpose.
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"<p>", b"<b>"))
    )
    with pytest.raises(PythonException, match="does not match"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    assert write_archive(make_pages_df(spark, []), str(tmp_path)).collect() == []
    assert read_archive(spark, str(tmp_path)).collect() == []
