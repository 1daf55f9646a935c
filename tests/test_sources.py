"""Tests for the raw source readers. All file contents here, including corrupt ones, are synthetic."""

from __future__ import annotations

import csv
import hashlib
import io
import json
import zipfile
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cotista.settings import Settings
from cotista.sources import (
    archives,
    delimited,
    filings,
    indicators,
    landing,
    market,
    queries,
)
from tests import plain_files
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    write_files,
    build_zip,
)

SAMPLE_CSV = b"CNPJ_FUNDO;DT_COMPTC;VL_QUOTA\nA;2024-01-02;1,5\n"
LARGE_CSV = SAMPLE_CSV + b"".join(
    b"%d;2024-01-03;%d\n" % (n * n, n) for n in range(3000)
)

EDGE_CASE_FILES = {
    "a/inf_202401.zip": build_zip(
        {
            "x.csv": SAMPLE_CSV,
            "y.csv": SAMPLE_CSV,
            "sub/z.csv": SAMPLE_CSV,
            "N.CSV": SAMPLE_CSV,
        }
    ),
    "a/inf_202402.ZIP": build_zip(
        {"new.csv": b"DT_COMPTC;CNPJ_FUNDO_CLASSE\r\n\r\ns/d;B\r\n;;;x"}
    ),
    "a/inf_202413.csv": b'\n"CNPJ_FUNDO_CLASSE";CNPJ_FUNDO;DT_COMPTC;OBS\xc7\nC;;2024-01-02\nC;D',
    "b/no_id_202403.zip": build_zip(
        {"m.csv": b"CODIGO;DT_COMPTC\n1;2024-03-01\n", "empty.csv": b""}
    ),
    "b/no_date_202404.csv": b"CNPJ_FUNDO;dt_comptc\nA;2024-04-01\n",
    "b/header_only_202405.csv": b"CNPJ_FUNDO;DT_COMPTC",
    "b/no_members_202406.zip": build_zip({}),
    "c/empty_202407.zip": b"",
    "c/cut_202408.zip": build_zip({"m.csv": SAMPLE_CSV})[:-30],
}


def create_files_df(spark, files: dict[str, bytes]):
    return create_df(
        spark,
        "report_files",
        [{"file_path": p, "content": c} for p, c in files.items()],
    )


def unpack_files(spark, files: dict[str, bytes], **options) -> archives.UnpackedFiles:
    return archives.unpack(create_files_df(spark, files), **options)


def test_read_zipped_csv_lists_members_and_records_unreadable_archives(
    spark, small_dir, lake
):
    files = plain_files.read_raw_files(small_dir, "report_files")
    assert collect_sorted_rows(
        queries.read_zipped_csv(spark, small_dir, lake.path)
    ) == [
        (path, name, len(content), hashlib.sha256(content).hexdigest())
        for path, name, content in plain_files.members(files)
    ]
    unreadable_paths = files.keys() - {
        path for path, _, _ in plain_files.members(files)
    }
    unreadable_df = lake.quality.read("unreadable_archives")
    assert {row.file_path for row in unreadable_df.collect()} == unreadable_paths


def test_fund_reports_match_reference_parser(spark, medium_dir):
    expected = plain_files.parse_typed_reports(
        plain_files.read_raw_files(medium_dir, "report_files")
    )
    assert_same_rows(queries.read_fund_reports(spark, medium_dir).collect(), expected)


def test_fund_registry_matches_reference_parser(spark, medium_dir):
    files = plain_files.read_raw_files(medium_dir, "registry_files")
    expected = [
        (
            path,
            row_no,
            *(plain_files.day(v) if k.startswith("dt_") else v for k, v in row.items()),
        )
        for path, row_no, row in plain_files.iter_registry_records(files)
    ]
    assert_same_rows(queries.read_fund_registry(spark, medium_dir).collect(), expected)


def test_each_member_is_parsed_with_its_own_header(spark):
    reports = filings.read_reports(unpack_files(spark, EDGE_CASE_FILES))
    columns = ("member_name", "row_no", "source_month", "fund_cnpj", "share_value")
    assert collect_sorted_rows(reports, *columns) == [
        ("inf_202413.csv", 1, None, None, None),
        ("inf_202413.csv", 2, None, "D", None),
        ("new.csv", 1, date(2024, 2, 1), "B", None),
        ("new.csv", 2, date(2024, 2, 1), None, None),
        ("x.csv", 1, date(2024, 1, 1), "A", 1.5),
        ("y.csv", 1, date(2024, 1, 1), "A", 1.5),
    ]


def test_header_check_reports_missing_and_unexpected_columns(spark):
    header_checks = filings.check_report_headers(
        create_files_df(spark, EDGE_CASE_FILES)
    )
    measures = "VL_TOTAL,VL_QUOTA,VL_PATRIM_LIQ,CAPTC_DIA,RESG_DIA,NR_COTST"
    assert collect_sorted_rows(header_checks.drop("file_path")) == [
        ("empty.csv", None, False, f"DT_COMPTC,{measures}", ""),
        ("header_only_202405.csv", "CNPJ_FUNDO", True, measures, ""),
        ("inf_202413.csv", "CNPJ_FUNDO", True, measures, "OBSÇ"),
        ("m.csv", None, False, measures, "CODIGO"),
        ("new.csv", "CNPJ_FUNDO_CLASSE", True, measures, ""),
        (
            "no_date_202404.csv",
            "CNPJ_FUNDO",
            False,
            f"DT_COMPTC,{measures}",
            "dt_comptc",
        ),
        ("x.csv", "CNPJ_FUNDO", True, measures.replace("VL_QUOTA,", ""), ""),
        ("y.csv", "CNPJ_FUNDO", True, measures.replace("VL_QUOTA,", ""), ""),
    ]


def test_skipped_files_and_members_are_reported(spark):
    problems = filings.find_report_file_problems(unpack_files(spark, EDGE_CASE_FILES))
    assert collect_sorted_rows(problems, "file_path", "member_name", "problem") == [
        ("b/no_date_202404.csv", "no_date_202404.csv", "unusable"),
        ("b/no_id_202403.zip", "empty.csv", "unusable"),
        ("b/no_id_202403.zip", "m.csv", "unusable"),
        ("c/cut_202408.zip", None, "unreadable"),
        ("c/empty_202407.zip", None, "unreadable"),
    ]


def test_partially_corrupt_archive_yields_no_rows(spark):
    content = bytearray(build_zip({"first.csv": SAMPLE_CSV, "second.csv": LARGE_CSV}))
    content[len(content) * 3 // 4] ^= 0xFF
    files = unpack_files(spark, {"damaged_202401.zip": bytes(content)})
    assert filings.read_reports(files).count() == 0
    assert files.unreadable.count() == 1


def test_large_member_is_parsed_across_multiple_partitions(spark, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    files = create_files_df(spark, {"big.zip": build_zip({"m.csv": LARGE_CSV})})
    blocks = archives.unpack(files, block_bytes=145).blocks
    parsed_df = delimited.read_columns(blocks, {"price": ["VL_QUOTA"]})
    rows = parsed_df.selectExpr(
        "row_no", "price", "spark_partition_id() AS task"
    ).collect()
    expected = [(1, "1,5")] + [(n + 2, str(n)) for n in range(3000)]
    assert sorted(row[:2] for row in rows) == expected
    assert len({row.task for row in rows}) == 8


CSV_FRAGMENTS = st.sampled_from(["a", "é", " ", ";", '"', "\n", "\r\n", "\x85", "\\"])
CSV_FIELDS = st.lists(CSV_FRAGMENTS, max_size=5)
CSV_RECORDS = st.lists(
    st.lists(CSV_FIELDS.map("".join), min_size=1, max_size=4), min_size=20, max_size=40
)


@settings(max_examples=15, deadline=None, database=None)
@given(
    rows=CSV_RECORDS,
    line_end=st.sampled_from(["\n", "\r\n"]),
    block_bytes=st.integers(1, 60),
)
def test_csv_round_trips_for_any_block_size(spark, rows, line_end, block_bytes):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", lineterminator=line_end).writerows(
        [["A", "B", "C"], [], *rows]
    )
    files = create_files_df(spark, {"f.csv": buffer.getvalue().encode("latin-1")})
    blocks = archives.unpack(files, block_bytes).blocks
    parsed_df = delimited.read_columns(blocks, {name: [name] for name in "ABC"})
    assert collect_sorted_rows(parsed_df, "row_no", *"ABC") == [
        (row_no, *(field or None for field in (*row, "", "")[:3]))
        for row_no, row in enumerate(rows, 1)
    ]


def test_quote_inside_unquoted_field_is_literal(spark):
    content = b'CNPJ_FUNDO;DENOM_SOCIAL\nA;5" FUND\nB;"two\nlines"\n'
    registry = filings.read_registry(unpack_files(spark, {"cad.csv": content}))
    assert collect_sorted_rows(registry, "row_no", "public_fund_name") == [
        (1, '5" FUND'),
        (2, "two\nlines"),
    ]


@pytest.mark.parametrize("block_bytes", [500, 1 << 20])
def test_unclosed_quote_is_reported_without_dropping_later_rows(spark, block_bytes):
    content = LARGE_CSV.replace(b"\n1;2024-01-03;1\n", b'\n1;2024-01-03;"1\n')
    files = unpack_files(spark, {"stray.csv": content}, block_bytes=block_bytes)
    assert filings.read_reports(files).filter("date IS NOT NULL").count() == 3001
    assert collect_sorted_rows(
        filings.find_report_file_problems(files), "problem", "detail"
    ) == [("unclosed_quote", "A quote in row 3 is never closed")]


def test_each_member_is_decompressed_once(monkeypatch):
    chunks = []
    original_read = zipfile.ZipExtFile.read
    monkeypatch.setattr(
        zipfile.ZipExtFile,
        "read",
        lambda *args: chunks.append(original_read(*args)) or chunks[-1],
    )
    content = build_zip({"m.csv": LARGE_CSV})
    list(
        archives._read_file(
            "a.zip",
            content,
            lambda stream: archives._read_blocks_and_summary(1000, stream),
        )
    )
    assert b"".join(chunks) == LARGE_CSV


def test_archives_are_unpacked_in_a_single_parallel_pass(spark, small_dir):
    reports = queries.read_fund_reports(spark, small_dir)
    assert "MapInArrow" not in get_physical_plan(reports)
    partition_ids = {
        path.rpartition("/")[2].split("-")[1] for path in reports.inputFiles()
    }
    assert len(partition_ids) > 1 or spark.sparkContext.defaultParallelism == 1


def test_landing_reader_returns_all_files_regardless_of_name(spark, tmp_path):
    files = {"top.zip": b"1", "a/b/ação [1] 100%.csv.gz": b"22", "a/empty.zip": b""}
    files |= {"a/.upload.zip": b"3", "_late/x.zip": b"4"}
    landing_dir = write_files(tmp_path / "landing zone", files)
    assert dict(landing.read_files(spark, landing_dir).collect()) == files


def create_responses_df(spark, *bodies):
    rows = [
        {"response_id": n, "series_code": 11, "body": body}
        for n, body in enumerate(bodies)
    ]
    return create_df(spark, "indicator_responses", rows)


def entries(*values) -> str:
    return json.dumps([{"data": "04/01/2021", "valor": value} for value in values])


def test_observations_are_deduplicated_to_latest_valid_entry(spark):
    responses = create_responses_df(
        spark, entries("1"), entries("2", "3,5", "NaN"), entries(None)
    )
    observations = indicators.read_observations(responses, Settings().calendar)
    assert collect_sorted_rows(observations) == [
        ("selic_daily_pct", date(2021, 1, 4), 3.5)
    ]


def test_responses_without_a_valid_json_array_are_rejected(spark):
    valid_body = entries("1")
    bodies = [
        None,
        valid_body[:-1],
        valid_body + " x",
        valid_body[1:-1],
        "<html>",
        "",
        "null",
        "[]",
    ]
    responses = create_responses_df(spark, *bodies)
    assert indicators.read_observations(responses, Settings().calendar).count() == 0
    assert [
        reason
        for _, _, reason in collect_sorted_rows(
            indicators.find_unreadable_responses(responses)
        )
    ] == [
        "no_body",
        *["broken_array"] * 2,
        *["not_an_array"] * 4,
    ]


def test_single_close_uses_given_ticker_only_when_closes_is_null(spark):
    closes = [
        {"ticker": "X", "adj_close": float("nan")},
        {"ticker": None, "adj_close": 0.0},
    ]
    quotes = [
        {"quote_id": 1, "quote_time": "2024-01-31T23:00-03:00", "single_close": 5.0},
        {
            "quote_id": 2,
            "quote_time": "2024-02-01",
            "closes": closes,
            "single_close": 6.0,
        },
        {"quote_id": 3, "quote_time": "2024-02-02", "closes": [], "single_close": 7.0},
        {"quote_id": 4, "quote_time": "2020-12-31", "single_close": 8.0},
    ]
    prices = market.read_prices(
        create_df(spark, "market_quotes", quotes), Settings().calendar, "ONE"
    )
    assert collect_sorted_rows(prices.drop("month")) == [
        (1, 1, date(2024, 1, 31), "ONE", 5.0),
        (2, 2, date(2024, 2, 1), None, 0.0),
    ]
