"""Standard-library parsers for landed files, used as a reference for the Spark readers."""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections.abc import Iterator
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from cotista.sources.raw import raw_path


def read_raw_files(raw_dir: str, table: str) -> dict[str, bytes]:
    rows = pq.read_table(raw_path(raw_dir, table)).to_pylist()
    return {row["file_path"]: row["content"] for row in rows}


def members(files: dict[str, bytes]) -> Iterator[tuple[str, str, bytes]]:
    for path, content in sorted(files.items()):
        if not path.lower().endswith(".zip"):
            yield path, path.split("/")[-1], content
        elif zipfile.is_zipfile(io.BytesIO(content)):
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                for name in sorted(archive.namelist()):
                    if re.fullmatch(r"[^/]*\.csv", name):
                        yield path, name, archive.read(name)


def parse_csv_records(content: bytes) -> tuple[list[str], list[dict]]:
    lines = csv.reader(
        io.StringIO(content.decode("latin-1"), newline=""), delimiter=";"
    )
    header, *rows = [line for line in lines if line] or [[]]
    return header, [
        {k: v for k, v in zip(header, row, strict=False) if v} for row in rows
    ]


def iter_report_records(
    files: dict[str, bytes],
) -> Iterator[tuple[str, str, int, dict]]:
    """Yield the records of each valid CSV in arrival order, keyed by raw table column name."""
    value_columns = (
        "dt_comptc vl_total vl_quota vl_patrim_liq captc_dia resg_dia nr_cotst".split()
    )
    for path, member, content in members(files):
        header, rows = parse_csv_records(content)
        id_columns = [
            name for name in ("CNPJ_FUNDO", "CNPJ_FUNDO_CLASSE") if name in header
        ]
        if id_columns and "DT_COMPTC" in header:
            for row_no, row in enumerate(rows, 1):
                raw_values = {name: row.get(name.upper()) for name in value_columns}
                yield path, member, row_no, {
                    "cnpj_fundo": row.get(id_columns[0]),
                    **raw_values,
                }


def iter_registry_records(files: dict[str, bytes]) -> Iterator[tuple[str, int, dict]]:
    columns = (
        "cnpj_fundo",
        "denom_social",
        "sit",
        "classe",
        "dt_reg",
        "dt_const",
        "dt_cancel",
    )
    for path, _, content in members(files):
        for row_no, row in enumerate(parse_csv_records(content)[1], 1):
            yield path, row_no, {name: row.get(name.upper()) for name in columns}


def parse_typed_reports(files: dict[str, bytes]) -> list[tuple]:
    parsers = (lambda text: text, day, money, number, money, money, money, count)
    return [
        (path, member, row_no, parse_month_from_path(path))
        + tuple(
            parse(text) for parse, text in zip(parsers, record.values(), strict=True)
        )
        for path, member, row_no, record in iter_report_records(files)
    ]


def parse_month_from_path(path: str) -> date | None:
    year_month = path.rsplit(".", 1)[0][-6:]
    return day(f"{year_month[:4]}-{year_month[4:]}-01")


def day(text: str | None) -> date | None:
    match = re.fullmatch(r" *(\d{4})-(\d\d)-(\d\d) *", text or "", re.ASCII)
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def parse_decimal(text: str | None) -> Decimal | None:
    match = re.fullmatch(r" *[+-]?\d+([.,]\d+)? *", text or "", re.ASCII)
    return Decimal(text.replace(",", ".")) if match else None


def number(text: str | None) -> float | None:
    return None if (value := parse_decimal(text)) is None else float(value)


def money(text: str | None) -> Decimal | None:
    if (value := parse_decimal(text)) is None or abs(value) >= 10**18:
        return None
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def count(text: str | None) -> int | None:
    if (
        (value := parse_decimal(text)) is None
        or value != int(value)
        or not -(2**63) <= value < 2**63
    ):
        return None
    return int(value)
