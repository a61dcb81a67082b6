"""Tests for writing and reading WARC archives."""

import gzip
import hashlib
import re

import pytest

from tests.builders import create_df, moment
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns
from timepoint.llm import queries, sql
from timepoint.llm.warc import (
    read_archives,
    resolve_revisits,
    restore_pages,
    write_archives,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"
OUTPUT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)

# Synthetic payload that mimics a WARC record boundary.
EMBEDDED_WARC_HEADERS = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n" * 3
)


def test_revisits_refer_to_min_page_id_and_restore_payload(spark, tmp_path, spread_out):
    htmls = (
        [None, "", "é" * 50, "x" * 99, EMBEDDED_WARC_HEADERS, "y" * 3_000_000] * 2
        + [EMBEDDED_WARC_HEADERS] * 300
        + ["\x00😀"]
    )
    pages_df = create_df(
        spark,
        PAGE_SCHEMA,
        [
            (page_id, f"http://example.org/{page_id}", html)
            for page_id, html in enumerate(htmls)
        ][::-1],
    )
    archive_dir = str(tmp_path / "a crawl")
    write_archives(
        with_conflicting_columns(pages_df, "original", "size"),
        archive_dir,
        archive_bytes=5000,
    )

    def build_expected_row(page_id: int, html: str | None) -> tuple:
        payload = (html or "").encode()
        first_page_id = htmls.index(html)
        type_and_reference = (
            ("revisit", first_page_id)
            if len(payload) >= 100 and first_page_id < page_id
            else ("response", None)
        )
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *type_and_reference,
        )

    records_df = read_archives(spark, archive_dir)
    assert collect_sorted_rows(resolve_revisits(records_df), *OUTPUT_COLUMNS) == [
        build_expected_row(*page) for page in enumerate(htmls)
    ]
    assert collect_sorted_rows(restore_pages(records_df), "page_id", "html") == [
        (n, (html or "").encode()) for n, html in enumerate(htmls)
    ]


def test_records_follow_warc_format_and_are_seekable(spark, tmp_path):
    rows = [
        (1, None, EMBEDDED_WARC_HEADERS),
        (2, "http://example.org/é\r\nWARC-Type: x", EMBEDDED_WARC_HEADERS),
    ]
    index_rows = collect_sorted_rows(
        write_archives(
            create_df(spark, PAGE_SCHEMA, rows), str(tmp_path), captured_at=moment(0)
        )
    )
    response, revisit = (
        gzip.decompress(
            (tmp_path / file_name).read_bytes()[offset : offset + length]
        ).decode()
        for _, file_name, offset, length in index_rows
    )
    header, block = response.split("\r\n\r\n", 1)
    assert header.startswith("WARC/1.1\r\nWARC-Type: response\r\n") and header.endswith(
        f"Content-Length: {len(block) - 4}"
    )
    assert (
        "WARC-Date: 1970-01-01T00:00:00Z\r\nWARC-Target-URI: about:blank\r\n" in header
    )
    assert (
        f"WARC-Refers-To: {re.search('<urn:uuid:.*>', header)[0]}\r\n" in revisit
        and EMBEDDED_WARC_HEADERS not in revisit
    )
    assert (
        "WARC-Target-URI: http://example.org/%C3%A9%0D%0AWARC-Type:%20x\r\n" in revisit
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, tmp_path):
    write_archives(
        create_df(
            spark,
            PAGE_SCHEMA,
            [(page_id, "u", EMBEDDED_WARC_HEADERS) for page_id in (1, 1, 2, 2, None)],
        ),
        f"{tmp_path}/odd",
    )
    resolved_rows = collect_sorted_rows(
        resolve_revisits(read_archives(spark, f"{tmp_path}/odd")),
        "page_id",
        "refers_to",
    )
    assert resolved_rows == [(1, None), (1, None), (2, 1), (2, 1), (None, None)]
    write_archives(create_df(spark, PAGE_SCHEMA, []), f"{tmp_path}/empty")
    assert resolve_revisits(read_archives(spark, f"{tmp_path}/empty")).count() == 0


def test_merging_crawls_deduplicates_payloads(spark, tmp_path):
    for page_id in (1, 3):
        write_archives(
            create_df(
                spark,
                PAGE_SCHEMA,
                [
                    (page_id, "u", EMBEDDED_WARC_HEADERS),
                    (page_id + 1, "v", EMBEDDED_WARC_HEADERS),
                ],
            ),
            f"{tmp_path}/crawl{page_id}",
        )
    write_archives(
        restore_pages(read_archives(spark, f"{tmp_path}/crawl*")), f"{tmp_path}/merged"
    )
    merged_df = resolve_revisits(read_archives(spark, f"{tmp_path}/merged"))
    assert collect_sorted_rows(merged_df, "page_id", "refers_to") == [
        (1, None),
        (2, 1),
        (3, 1),
        (4, 1),
    ]


# Each case deliberately corrupts the archive, by truncating it or altering its payload.
@pytest.mark.parametrize(
    ("old", "new", "message"),
    [(b"page\r\n\r\n", b"", "cut off"), (b"a page", b"a cage", "digest")],
)
def test_corrupt_archive_fails_the_job(spark, tmp_path, old, new, message):
    write_archives(create_df(spark, PAGE_SCHEMA, [(1, "u", "a page")]), str(tmp_path))
    [archive] = tmp_path.glob("*")
    archive.write_bytes(
        gzip.compress(gzip.decompress(archive.read_bytes()).replace(old, new))
    )
    with pytest.raises(Exception, match=message):
        read_archives(spark, str(tmp_path)).collect()


def test_sample_pages_match_reference_sql(spark, sample_dir, corpus_sql):
    assert_matches_sql(
        queries.web_archives(spark, sample_dir), corpus_sql, sql.ARCHIVED_RECORDS_SQL
    )
