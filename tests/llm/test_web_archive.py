"""Web archive tests. All pages and archives, including the corrupt ones, are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zipfile

import pyarrow as pa
import pytest

from cotista.llm import queries, web_archive, zip_directory
from tests.llm.corpus import assert_matches_reference_sql, with_conflicting_columns
from tests.support import collect_sorted_rows, write_files

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def create_pages_df(spark, rows: list[tuple]):
    table = pa.Table.from_pylist(
        [dict(zip(PAGES_SCHEMA.names, row)) for row in rows], PAGES_SCHEMA
    )
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(2))


def build_archive(members: dict[str, bytes], method: int = zipfile.ZIP_STORED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        archive.comment = (
            b"a comment with PK\x05\x06 in it, and enough bytes after that"
        )
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def locate_archive_records(spark, tmp_path, content: bytes):
    archive_dir = write_files(tmp_path, {"crawl.zip": content})
    return web_archive.locate_records(
        spark.sql("SELECT 'crawl.zip' AS file_path"), archive_dir
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "a\r\n\r\nWARC/1.1\r\n\x00" * 200_000
    rows = [(n, f"http://example.org/{n}", large_html) for n in range(30)]
    rows += [
        rows[29],
        (None, None, large_html),
        (40, None, small_html),
        (41, "", small_html),
        (42, None, None),
    ]
    rows += [(43, "http://example.org/a b\r\nWARC-Type: é", warc_like_html)]
    archive_dir = str(tmp_path / "web archive")
    packages_df = web_archive.write_packages(
        create_pages_df(spark, rows), archive_dir, package_bytes=3000
    )
    ranges_df = web_archive.locate_records(packages_df, archive_dir)
    assert collect_sorted_rows(
        web_archive.read_records(ranges_df, archive_dir),
        "page_id",
        "refers_to",
        "payload",
    ) == [
        *((n, 29, b"") for n in (None, *range(29))),
        *[(29, None, large_html.encode())] * 2,
        *(
            (n, None, text.encode())
            for n, text in enumerate([small_html, small_html, "", warc_like_html], 40)
        ),
    ]

    filtered_df = web_archive.read_records(
        ranges_df.filter("url = 'http://example.org/7'"), archive_dir
    )
    digest = hashlib.sha1(large_html.encode()).hexdigest()
    assert collect_sorted_rows(
        filtered_df, "record_type", "declared_bytes", "declared_digest"
    ) == [("revisit", 1000, digest)]

    assert packages_df.count() > 2
    for name, record_count in packages_df.collect():
        with zipfile.ZipFile(f"{archive_dir}/{name}") as archive:
            assert gzip.decompress(archive.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            assert len(archive.read("indexes/index.cdxj").splitlines()) == record_count


def test_archived_pages_match_reference_sql(spark, medium_dir):
    assert_matches_reference_sql(
        queries.archived_pages(spark, medium_dir), "archived_pages", medium_dir
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    archive_dir = str(tmp_path)
    packages_df = web_archive.write_packages(create_pages_df(spark, []), archive_dir)
    assert web_archive.read_records(
        web_archive.locate_records(packages_df, archive_dir), archive_dir
    ).isEmpty()


@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
@pytest.mark.parametrize("zip64", [False, True])
def test_reads_members_from_standard_and_zip64_directories(monkeypatch, method, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    members = {"first": b"1" * 3_000_000, "pasta/ação": b"22", "empty": b""}
    content = build_archive(members, method)
    assert (b"PK\x06\x06" in content) == zip64
    file, extracted = pa.BufferReader(content), {}
    for member in zip_directory.members(file):
        start = zip_directory.read_data_offset(file, member)
        extracted[member.name] = zip_directory.open_range(
            file, start, member.packed_size, method
        ).read()
    assert extracted == members


@pytest.mark.parametrize("kept", [0, 10, -60])
def test_truncated_package_raises_value_error(kept):
    with pytest.raises(ValueError):
        list(zip_directory.members(pa.BufferReader(build_archive({"a": b"1"})[:kept])))


def test_uncompressed_member_without_index_is_read_in_full(spark, tmp_path):
    digest = hashlib.sha1(b"body")
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Payload-Digest: sha1:%b\r\n" % (
        base64.b32encode(digest.digest())
    )
    content = build_archive(
        {"old.warc": (header + b"Content-Length: 4\r\n\r\nbody\r\n\r\n") * 2}
    )
    records_df = web_archive.read_records(
        locate_archive_records(spark, tmp_path, content), str(tmp_path)
    )
    expected = [("resource", digest.hexdigest(), b"body")] * 2
    assert (
        collect_sorted_rows(records_df, "record_type", "declared_digest", "payload")
        == expected
    )


def test_out_of_bounds_index_entry_raises_with_package_name(spark, tmp_path):
    index_line = (
        b'org,example)/ 1970 {"filename": "a.warc", "offset": "2", "length": "9"}\n'
    )
    ranges_df = locate_archive_records(
        spark,
        tmp_path,
        build_archive({"archive/a.warc": b"WARC/", "indexes/a.cdxj": index_line}),
    )
    with pytest.raises(Exception, match="crawl.zip.*points outside"):
        ranges_df.collect()
