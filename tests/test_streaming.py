from __future__ import annotations

import os
from datetime import date

import pytest

from cotista.settings import Settings
from cotista.streaming import funds, ledger
from cotista.streaming.runner import Pace
from tests.support import (
    PRODUCT,
    create_df,
    make_transaction,
    report,
    collect_sorted_rows,
    write_files,
    write_parquet,
    build_zip,
)


@pytest.fixture
def store(lake):
    return lake.store("stream")


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing zone"


@pytest.fixture
def deliver(spark, landing):
    """Return a function that atomically writes raw table rows to a new file in the landing zone."""

    def write_landing_file(table: str, *rows: dict) -> None:
        write_parquet(spark, landing / ".upload", table, list(rows))
        (landing / ".upload").rename(
            landing / f"{len(list(landing.glob('*.parquet')))}.parquet"
        )

    return write_landing_file


@pytest.mark.parametrize("stop_after_commit", [False, True])
def test_monthly_flows_recover_from_failure_around_commit(
    spark, store, landing, deliver, failing_commits, stop_after_commit
):
    products = create_df(spark, "internal_funds", [PRODUCT])

    def run_stream():
        calendar = Settings().calendar
        config = Pace(files_per_batch=1)
        stream = ledger.start_monthly_flows(
            store, str(landing), products, calendar, config
        )
        stream.awaitTermination()

    deliver(
        "internal_transactions",
        make_transaction(1),
        make_transaction(1),
        make_transaction(2, "2026-05-01"),
    )
    run_stream()
    deliver(
        "internal_transactions",
        make_transaction(3, amount="4", transaction_type="Resgate"),
    )
    with failing_commits(after=stop_after_commit):
        run_stream()
    excluded_rows = [
        make_transaction(5, "2020-01-01"),
        make_transaction(6, fund_key="?"),
    ]
    deliver("internal_transactions", make_transaction(4), *excluded_rows)
    run_stream()
    flows = store.read(ledger.MONTHLY_FLOWS.name)
    assert collect_sorted_rows(
        flows, "month_start", "net_flow_amount", "transaction_count"
    ) == [
        (date(2024, 1, 1), 26, 4),
        (date(2026, 5, 1), 10, 1),
    ]


def test_late_subscription_retracts_redemption_pressure_flags(
    store, landing, deliver, configure
):
    configure({"spark.sql.session.timeZone": "America/Sao_Paulo"})

    def run_and_get_flagged_windows() -> list[tuple[int, int]]:
        ledger.start_redemption_pressure(store, str(landing)).awaitTermination()
        windows = collect_sorted_rows(
            store.read(ledger.REDEMPTION_PRESSURE_TABLE), "first_day", "last_day"
        )
        return [(first.day, last.day) for first, last in windows]

    deliver(
        "internal_transactions",
        make_transaction(1, "2024-01-10", transaction_type="Resgate"),
    )
    assert run_and_get_flagged_windows() == [(day, day + 6) for day in range(4, 11)]
    deliver("internal_transactions", make_transaction(2, "2024-01-08"))
    assert run_and_get_flagged_windows() == [(9, 15), (10, 16)]


def test_transactions_are_deduplicated_to_first_valid_record(
    store, landing, deliver, failing_commits
):
    def run_and_get_files() -> set[str]:
        ledger.start_unique_transactions(store, str(landing)).awaitTermination()
        return set(store.read(ledger.UNIQUE_TRANSACTIONS.name).inputFiles())

    early_export = {"export_date": date(2024, 1, 11)}
    deliver(
        "internal_transactions",
        make_transaction(1, amount="2"),
        make_transaction(1, amount="1", **early_export),
    )
    deliver("internal_transactions", make_transaction(2, "s/d", **early_export))
    initial_files = run_and_get_files()
    deliver(
        "internal_transactions",
        make_transaction(1, amount="3"),
        make_transaction(2, "1999-01-01", "4"),
    )
    with failing_commits(after=True):
        run_and_get_files()
    assert run_and_get_files() > initial_files
    stored_df = store.read(ledger.UNIQUE_TRANSACTIONS.name)
    assert collect_sorted_rows(stored_df, "transaction_id", "amount") == [
        (1, 1),
        (2, 4),
    ]


def test_late_report_can_backfill_or_restate_previous_day(store, landing, deliver):
    def ingest_and_get_state(*reports) -> tuple:
        deliver("fund_daily_reports", *reports)
        funds.start_fund_states(store, str(landing)).awaitTermination()
        (fund,) = funds.read_fund_states(store).collect()
        return (
            fund.date.day,
            fund.previous_date and fund.previous_date.day,
            fund.daily_return,
        )

    assert ingest_and_get_state(
        report(5, "2024-01-20", "120"), report(6, "2024-01-21", "NaN")
    ) == (20, None, None)
    assert ingest_and_get_state(
        report(7, "2024-01-10", "60"), report(8, "2024-01-05", "1")
    ) == (20, 10, 1.0)
    assert ingest_and_get_state(
        report(9, "2024-01-10", "80"), report(4, "2024-01-20", "999")
    ) == (20, 10, 0.5)
    assert len(store.read(funds.FUND_STATES.name).first().recent_days) == 2


def test_each_report_file_is_aggregated_exactly_once(store, landing, failing_commits):
    def build_archive(*lines: str) -> bytes:
        header = "CNPJ_FUNDO;DT_COMPTC;CAPTC_DIA;RESG_DIA"
        return build_zip({"m.csv": "\n".join([header, *lines]).encode()})

    def ingest(files: dict[str, bytes]) -> None:
        funds.start_fund_flows(store, write_files(landing, files)).awaitTermination()

    # The truncated and empty archives are synthetic test data.
    ingest(
        {
            "a/r_202401.zip": build_archive("A;2024-01-20;10;", ";2024-01-21;5;"),
            "a/cut é.zip": b"PK",
        }
    )
    with failing_commits(after=True):
        ingest(
            {
                "b/r_202402.zip": build_archive("A;2024-01-05;1;3", "A;2024-02-01;;"),
                "b/empty.zip": b"",
            }
        )
    ingest({"_late/r_202402.zip": build_archive("A;2024-02-02;7;")})
    ingest({})
    assert collect_sorted_rows(store.read(funds.FUND_FLOWS.name)) == [
        ("A", date(2024, 1, 1), 2, date(2024, 1, 20), 11, 3, 8),
        ("A", date(2024, 2, 1), 2, date(2024, 2, 2), 7, 0, 7),
    ]
    unreadable_df = store.read(funds.FILE_PROBLEMS_TABLE).filter(
        "problem = 'unreadable'"
    )
    assert collect_sorted_rows(unreadable_df, "file_path") == [
        ("a/cut é.zip",),
        ("b/empty.zip",),
    ]


def test_file_with_old_modification_time_is_ingested(store, landing, deliver):
    for index in range(2):
        deliver("internal_transactions", make_transaction(index))
        if index:
            os.utime(landing / "1.parquet", (10**9, 10**9))
        ledger.start_unique_transactions(store, str(landing)).awaitTermination()
    assert store.read(ledger.UNIQUE_TRANSACTIONS.name).count() == 2


def test_stream_with_trigger_interval_stays_active(store, landing, deliver):
    deliver("internal_transactions", make_transaction(1))
    stream = ledger.start_unique_transactions(
        store, str(landing), Pace(interval="1 second")
    )
    try:
        stream.processAllAvailable()
        deliver("internal_transactions", make_transaction(1), make_transaction(2))
        stream.processAllAvailable()
        assert stream.isActive
    finally:
        stream.stop()
    assert store.read(ledger.UNIQUE_TRANSACTIONS.name).count() == 2


def test_resuming_without_checkpoint_raises(store, landing, deliver):
    with store.transaction() as txn:
        txn.notes["last_batch_of_unique_transactions"] = 3
    deliver("internal_transactions", make_transaction(1))
    with pytest.raises(RuntimeError, match="checkpoint is gone"):
        ledger.start_unique_transactions(store, str(landing))
