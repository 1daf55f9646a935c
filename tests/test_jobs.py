from __future__ import annotations

import uuid
from datetime import date

import pytest

from cotista.cross_check import build_duckdb_sql
from cotista.incremental.fund_mart import read_fund_mart
from cotista.jobs import deliveries, ingest, queries
from cotista.jobs.answers import write_answers
from cotista.jobs.dashboard import CHARTS, MartReader, refresh_dashboard
from cotista.jobs.refresh import Sources, rebuild_marts, refresh, refresh_public_funds
from cotista.jobs.summary import run_summary
from cotista.plans.publish import read_period
from cotista.quality.coverage import MissingMonthsError
from cotista.quality.filings import summarize_file_quality, find_restatements
from cotista.schemas import GOLD, MARTS, MODEL, SILVER
from cotista.settings import REPORTING_DATE, Period, Settings
from cotista.storage.lake import Lake
from cotista.storage.warehouse import open_warehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_transaction,
    make_registry_rows,
    report,
    collect_sorted_rows,
    run_duckdb,
    write_files,
    write_raw_tables,
    build_zip,
)

SETTINGS = Settings(as_of=REPORTING_DATE)


@pytest.fixture(scope="module")
def built(spark, tiny_dir, tmp_path_factory) -> Lake:
    """Return a lake populated by one full refresh. Tests must treat it as read-only."""
    lake = Lake(spark, str(tmp_path_factory.mktemp("built")))
    refresh(lake, Sources(tiny_dir), SETTINGS)
    return lake


def build_report_archive(*days: str) -> bytes:
    lines = [f"A;{day};{100 + int(day[5:7])};500" for day in days]
    header = "CNPJ_FUNDO;DT_COMPTC;VL_QUOTA;VL_PATRIM_LIQ"
    return build_zip({"m.csv": "\n".join([header, *lines]).encode()})


def test_full_refresh_publishes_every_table_at_declared_grain(spark, built):
    assert set(built.silver.snapshot()) == set(SILVER)
    assert set(open_warehouse(spark, built.default_warehouse).tables()) == set(GOLD)
    tables = {**built.silver.snapshot(), **built.gold.snapshot()}
    for name, schema in (SILVER | GOLD).items():
        assert tables[name].dtypes == list(schema.columns.items())
        if schema.key:
            assert (
                tables[name].groupBy(*schema.key).count().filter("count > 1").isEmpty()
            ), name
    assert (
        built.quality.read("monthly_coverage").filter("status = 'missing'").count() == 1
    )


def test_strict_refresh_fails_on_missing_month_before_publishing(lake, tiny_dir):
    with pytest.raises(MissingMonthsError):
        refresh(lake, Sources(tiny_dir), SETTINGS, strict=True)
    assert not lake.silver.snapshot() and not lake.gold.snapshot()


def test_rerun_after_failure_does_not_duplicate_rows(
    lake, built, tiny_dir, failing_commits
):
    with failing_commits(after=True):
        refresh(lake, Sources(tiny_dir), SETTINGS, skip_public=True)
    assert lake.silver.snapshot() and not lake.gold.snapshot()
    published = refresh(lake, Sources(tiny_dir), SETTINGS, skip_public=True)
    expected = {**built.silver.snapshot(), **built.gold.snapshot()}
    for name, row_count in collect_sorted_rows(
        run_summary(published), "table_name", "row_count"
    ):
        assert row_count == expected[name].count(), name


def test_skip_public_refresh_preserves_public_tables(spark, lake, built, tmp_path):
    warehouse = open_warehouse(spark, lake.default_warehouse)
    warehouse.load(built.gold.snapshot())
    raw_dir = write_raw_tables(
        spark, tmp_path / "raw", internal_transactions=[make_transaction(1)]
    )
    refresh(lake, Sources(raw_dir), SETTINGS, skip_public=True)
    tables = warehouse.tables()
    assert tables["fact_transactions"].count() == 1
    assert (
        tables["gold_risk_return"].count()
        == built.gold.read("gold_risk_return").count()
        > 0
    )


def test_csv_layers_match_parquet_results(lake, messy_dir):
    published = refresh(lake, Sources(messy_dir), SETTINGS, file_format="csv")
    assert_matches_sql(
        run_summary(published), build_duckdb_sql("full_refresh"), messy_dir
    )


def test_csv_export_does_not_modify_gold_layer(spark, lake, tiny_dir):
    first, second = (
        collect_sorted_rows(queries.write_layer_csv(spark, tiny_dir, lake.path))
        for _ in range(2)
    )
    assert first and first == second
    assert lake.store("csv/gold").latest_version() == 2
    assert not lake.gold.snapshot()


def test_fund_limit_filters_reports_and_registry(lake, tiny_dir):
    published = refresh_public_funds(lake, Sources(tiny_dir), Settings(fund_limit=3))
    funds = set(collect_sorted_rows(published["silver_cvm_fund_daily"], "fund_cnpj"))
    assert len(funds) == 3
    assert (
        set(collect_sorted_rows(published["silver_cvm_registry"], "fund_cnpj")) <= funds
    )


def test_marts_with_missing_inputs_are_skipped(lake, built):
    with lake.gold.transaction() as txn:
        available_tables = MODEL.keys() - {"dim_date", "fact_market_monthly"}
        txn.adopt(built.gold.snapshot().only(available_tables))
    marts = rebuild_marts(lake, SETTINGS).gold
    assert set(marts) == {
        "gold_public_funds_monthly",
        "gold_risk_return",
        "gold_macro_funds_monthly",
    }
    macro_df = marts["gold_macro_funds_monthly"]
    assert macro_df.filter("renda_fixa_net_flow IS NOT NULL").isEmpty()
    assert not macro_df.filter("total_public_net_flow IS NOT NULL").isEmpty()


def test_ingest_loads_each_file_once_and_retries_unreadable_files(
    lake, tmp_path, failing_commits
):
    # The truncated and overwritten archives are synthetic test data.
    landing_dir = tmp_path / "landing"
    january = build_report_archive("2024-01-02", "2024-01-03")
    february = build_report_archive("2024-02-01")
    write_files(
        landing_dir,
        {
            "r_202401.zip": january,
            "r_202402.zip": february[:20],
            "none.zip": build_zip({}),
        },
    )
    assert collect_sorted_rows(
        ingest.ingestion_status(ingest.ingest_reports(lake.bronze, str(landing_dir)))
    ) == [
        ("none.zip", "loaded", 1, 0),
        ("r_202401.zip", "loaded", 1, 2),
        ("r_202402.zip", "unreadable", None, 0),
    ]

    write_files(
        landing_dir, {"r_202401.zip": b"never opened again", "r_202402.zip": february}
    )
    with failing_commits():
        ingest.ingest_reports(lake.bronze, str(landing_dir))
    assert lake.bronze.read(ingest.REPORTS).count() == 2

    retry_snapshot = ingest.ingest_reports(lake.bronze, str(landing_dir))
    assert collect_sorted_rows(ingest.ingestion_status(retry_snapshot))[1:] == [
        ("r_202401.zip", "loaded", 1, 2),
        ("r_202402.zip", "loaded", 2, 1),
    ]
    assert retry_snapshot.partitions(ingest.REPORTS) == [202401, 202402]
    assert retry_snapshot[ingest.REPORTS].count() == 3
    assert (
        ingest.ingest_reports(lake.bronze, str(landing_dir)).version
        == retry_snapshot.version
    )


def test_returns_span_gap_left_by_unreadable_file(lake, tmp_path):
    report_files = {
        "r_202401.zip": build_report_archive("2024-01-31"),
        "r_202402.zip": b"",
        "r_202403.zip": build_report_archive("2024-03-01"),
    }
    registry_files = {
        "b/cad.csv": b"CNPJ_FUNDO;DENOM_SOCIAL\nA;Later",
        "a/cad.csv": b"DENOM_SOCIAL;CNPJ_FUNDO\nAlfa;A",
    }
    sources = Sources(
        reports_dir=write_files(tmp_path / "reports", report_files),
        registry_dir=write_files(tmp_path / "register", registry_files),
    )
    fund = refresh_public_funds(lake, sources, Settings(fund_limit=1))[
        "gold_risk_return"
    ].first()
    assert (fund.public_fund_name, fund.months_count) == ("Alfa", 2)
    assert fund.accumulated_return == pytest.approx(103 / 101 - 1)


@pytest.mark.parametrize(
    "target", ["jdbc:nothing:here", "no-such-scheme://warehouse", "empty"]
)
def test_mart_reader_falls_back_to_files_without_usable_warehouse(
    built, tmp_path, target
):
    reader = MartReader(str(tmp_path) if target == "empty" else target, built.gold)
    assert (reader.source, reader.missing) == ("files", [])
    with pytest.raises(ValueError, match="dim_customer"):
        reader.read("dim_customer")


def test_jdbc_warehouse_returns_typed_marts_without_file_fallback(spark, built):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    name = "gold_public_funds_monthly"
    open_warehouse(spark, url).load(built.gold.snapshot().only([name]))
    reader = MartReader(url, built.gold)
    assert (reader.source, len(reader.missing)) == ("warehouse", 6)
    assert_same_rows(reader.read(name).collect(), built.gold.read(name).collect())
    for mart, schema in MARTS.items():
        assert reader.read(mart).dtypes == list(schema.columns.items())
    assert reader.read("gold_risk_return").isEmpty()


def test_period_filters_time_series_but_not_rankings(lake, built):
    reader = MartReader(built.default_warehouse, built.gold)
    full_run = refresh_dashboard(reader, lake.dashboard, REPORTING_DATE)
    quarter = Period(date(2024, 1, 1), date(2024, 3, 31))
    quarter_run = refresh_dashboard(reader, lake.dashboard, REPORTING_DATE, quarter)
    assert full_run.period == Period(date(2021, 1, 1), date(2026, 12, 1))
    for name, chart in CHARTS.items():
        changed = collect_sorted_rows(
            quarter_run.datasets[name]
        ) != collect_sorted_rows(full_run.datasets[name])
        assert changed == chart.takes_period, name
    assert lake.dashboard.read("macro_panel_series").count() == 3


def test_chart_with_missing_columns_is_reported_and_unpublished(spark, lake, built):
    lake.dashboard.publish({"top_cities": spark.range(1)})
    cities_df = built.gold.read("gold_city_investment").drop("city", "redemptions")
    lake.gold.publish({"gold_city_investment": cities_df})
    reader = MartReader(lake.default_warehouse, lake.gold)
    run = refresh_dashboard(reader, lake.dashboard, REPORTING_DATE)
    assert run.skipped == {"top_cities": ["city", "redemptions"]}
    assert set(lake.dashboard.snapshot()) == CHARTS.keys() - {"top_cities"}
    assert run.period == Period(REPORTING_DATE, REPORTING_DATE)


def test_unreadable_mart_affects_only_dependent_charts(lake, built, tmp_path):
    # The corrupt file is synthetic test data.
    corrupt_dir = write_files(tmp_path / "damaged", {"part-0.parquet": b"not Parquet"})
    name = "gold_internal_flows_monthly"
    with lake.store("warehouse").transaction() as txn:
        txn.adopt(built.gold.snapshot())
        txn.stored[name] = txn.stored[name].with_paths(lambda _: f"file:{corrupt_dir}")
    reader = MartReader(lake.default_warehouse, built.gold)
    run = refresh_dashboard(reader, lake.dashboard, REPORTING_DATE)
    assert run.unreadable == {name}
    assert collect_sorted_rows(
        run.report().filter("status != 'complete' OR row_count = 0").drop("tab")
    ) == [
        ("monthly_flow_volumes", "skipped", 0),
        ("overview_kpis", "partial", 5),
        ("top_net_flow_months", "skipped", 0),
    ]


@pytest.fixture
def three_years(spark, tmp_path) -> str:
    """Write raw data where fund A is largest in 2022 and B in 2024. Two of A's reports arrive late."""
    filings = [
        ("2021-12-30", "50", "A", date(2021, 12, 1), "9"),
        ("2021-12-31", "100", "A", date(2022, 1, 1), "9"),
        ("2022-01-31", "110", "A", date(2022, 1, 1), "9"),
        ("2022-01-31", "1", "B", date(2022, 1, 1), "5"),
        ("2022-12-30", "500", "A", date(2023, 1, 1), "9"),
        ("2024-01-31", "1", "B", date(2024, 1, 1), "99"),
    ]
    reports = [
        report(
            n,
            day,
            price,
            fund,
            source_month=month,
            vl_patrim_liq=net_worth,
            captc_dia="2",
        )
        for n, (day, price, fund, month, net_worth) in enumerate(filings)
    ]
    return write_raw_tables(
        spark,
        tmp_path / "raw",
        fund_daily_reports=reports,
        fund_registry=make_registry_rows("A", "B"),
    )


def test_year_range_filters_reports_by_source_file(spark, lake, three_years):
    monthly_df = queries.year_range_refresh(spark, three_years, lake.path, 2022, 2022)
    assert collect_sorted_rows(monthly_df) == [
        (date(2021, 12, 1), 1, 2, 100.0, None, None, None, None),
        (date(2022, 1, 1), 2, 4, 105.0, None, None, None, None),
    ]
    assert (
        lake.quality.read("monthly_coverage").filter("status = 'missing'").count() == 11
    )


@pytest.mark.parametrize("years, largest", [((2022, 2022), "A"), ((), "B")])
def test_fund_limit_uses_latest_file_in_year_range(lake, three_years, years, largest):
    published = refresh_public_funds(
        lake, Sources(three_years), Settings(*years, fund_limit=1)
    )
    assert collect_sorted_rows(published["gold_risk_return"], "fund_cnpj") == [
        (largest,)
    ]


@pytest.mark.parametrize("listed", [[], ["B", "B", None, "b"]])
def test_only_listed_funds_are_loaded(spark, lake, three_years, listed):
    funds_df = spark.createDataFrame([(fund,) for fund in listed], "fund_cnpj string")
    outcomes_df = queries.fund_list_refresh(spark, three_years, lake.path, funds_df)
    expected = [("B", "published", 2), ("b", "no_reports", 0)] if listed else []
    assert (
        collect_sorted_rows(outcomes_df, "fund_cnpj", "outcome", "report_rows")
        == expected
    )
    assert lake.silver.read("silver_cvm_fund_daily").count() == len(expected)


def test_read_period_prunes_year_partitions(built):
    gold = built.gold.snapshot()
    period = Period(date(2023, 2, 1), date(2023, 3, 31))
    period_df = read_period(gold, "fact_transactions", period)
    assert {path.split("/")[-2] for path in period_df.inputFiles()} == {"part=2023"}
    expected_df = gold["fact_transactions"].filter(
        "date_key BETWEEN 20230201 AND 20230331"
    )
    assert period_df.count() == expected_df.count() > 0


def test_new_session_queries_tables_by_name_and_sees_later_loads(
    spark, lake, built, tiny_dir
):
    database = f"test_{uuid.uuid4().hex}"
    analyst_session = spark.newSession()
    warehouse = open_warehouse(spark, lake.default_warehouse, database)
    warehouse.load(built.gold.snapshot().only(MODEL))
    output_store = Lake(analyst_session, lake.path).store("answers")
    for name, result_df in write_answers(
        analyst_session, database, output_store, SETTINGS
    ).items():
        columns = [
            column for column, _ in run_duckdb(build_duckdb_sql(name), tiny_dir)[0]
        ]
        assert sorted(result_df.columns) == sorted(columns)
        assert_matches_sql(result_df.select(*columns), build_duckdb_sql(name), tiny_dir)
    warehouse.load({"dim_fund": built.gold.read("dim_fund").limit(3)})
    assert analyst_session.sql(f"SELECT * FROM {database}.dim_fund").count() == 3


def test_refresh_ingests_landed_rate_and_price_files(lake, empty_dir, tmp_path):
    # The API responses and quotes, including the malformed ones, are synthetic test data.
    response = b'[{"data": "02/01/2024", "valor": "%b"}]'
    rate_files = {
        "11/10.json": response % b"0,5",
        "_old/11/9.json": response % b"9",
        "11/12.json": b"",
    }
    quote = b'{"quote_id": %d, "quote_time": "2024-01-0%d", "single_close": %d}\n'
    price_files = {
        "_a.json": quote % (1, 2, 10) + quote % (2, 3, 12),
        "cut.json": quote % (3, 4, 1) + b"{",
    }
    sources = Sources(
        empty_dir,
        reports_dir=write_files(
            tmp_path / "reports",
            {"_late/r_202401.zip": build_report_archive("2024-01-02")},
        ),
        rates_dir=write_files(tmp_path / "rates", rate_files | {"notes.txt": b""}),
        prices_dir=write_files(tmp_path / "prices", price_files),
    )
    published = refresh(lake, sources, SETTINGS)
    assert collect_sorted_rows(published["fact_macro_monthly"]) == [
        (date(2024, 1, 1), 0.5, None)
    ]
    assert collect_sorted_rows(
        published["gold_market_comparison_monthly"], "asset_index_base_100"
    ) == [(120,)]
    daily_df = published["silver_cvm_fund_daily"]
    assert daily_df.dtypes == list(SILVER["silver_cvm_fund_daily"].columns.items())
    assert daily_df.count() == 1
    bronze = lake.bronze.snapshot()
    assert collect_sorted_rows(bronze[ingest.UNREADABLE_RESPONSES], "file_path") == [
        ("11/12.json",),
        ("notes.txt",),
    ]
    assert collect_sorted_rows(bronze[ingest.UNREADABLE_PRICE_FILES]) == [
        ("cut.json", "Line 2 isn't a quote")
    ]


def test_incremental_load_handles_out_of_order_files_and_recovers_from_failure(
    lake, tmp_path, failing_commits
):
    registry_dir = write_files(
        tmp_path / "register", {"cad.csv": b"CNPJ_FUNDO;DENOM_SOCIAL\nA;Alfa"}
    )

    def write_and_load(files: dict[str, str]):
        header = "CNPJ_FUNDO;DT_COMPTC;VL_QUOTA\n"
        csv_files = {path: (header + rows).encode() for path, rows in files.items()}
        return deliveries.load_deliveries(
            lake, write_files(tmp_path / "in", csv_files), registry_dir
        )

    write_and_load(
        {"b/r_202402.csv": "A;2024-01-31;200\nA;2024-02-29;300\n;2024-02-01;1"}
    )
    with failing_commits(after=True):
        write_and_load(
            {"a/r_202401.csv": "A;2024-01-02;100\nA;2024-01-31;999\nA;s/d;1"}
        )
    store = write_and_load({})
    assert collect_sorted_rows(
        read_fund_mart(store), "month_start", "return_index_base_100"
    ) == [
        (date(2024, 1, 1), 200),
        (date(2024, 2, 1), 300),
    ]
    assert collect_sorted_rows(
        store.read(deliveries.REJECTED_REPORTS), "file_path", "reason"
    ) == [
        ("a/r_202401.csv", "invalid_date"),
        ("b/r_202402.csv", "no_fund_id"),
    ]
    assert write_and_load({}).latest_version() == 2

    bronze_df = lake.bronze.read(ingest.REPORTS)
    assert collect_sorted_rows(
        find_restatements(bronze_df), "first_share_value", "latest_share_value"
    ) == [(999, 200)]
    assert collect_sorted_rows(summarize_file_quality(bronze_df), "repeated_days") == [
        (0,),
        (1,),
    ]
