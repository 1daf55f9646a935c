"""The dependency graph of the warehouse tables and the builder for each."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from cotista.plans import marts, silver, star, universe
from cotista.runtime import materialize
from cotista.schemas import RAW
from cotista.settings import REPORTING_DATE, Settings
from cotista.sources import filings, indicators, market
from cotista.sources.raw import read_raw

_LEDGER_MODEL_TABLES = ("fact_transactions", "dim_date", "dim_customer", "dim_fund")
_INVESTOR_MARTS = {"gold_investor_profile_fund_type", "gold_city_investment"}

# The dimensional model tables that each mart requires. The three ledger marts are built together
# or not at all, so that the dashboard never shows them from different runs.
MART_INPUTS = {
    "gold_public_funds_monthly": ("fact_public_fund_monthly",),
    "gold_risk_return": ("fact_public_fund_monthly",),
    "gold_internal_flows_monthly": _LEDGER_MODEL_TABLES,
    "gold_investor_profile_fund_type": _LEDGER_MODEL_TABLES,
    "gold_city_investment": _LEDGER_MODEL_TABLES,
    "gold_macro_funds_monthly": ("fact_macro_monthly",),
    "gold_market_comparison_monthly": ("fact_market_monthly",),
}

_LEDGER_ROW_SOURCES = (
    "fact_transactions",
    "silver_internal_transactions",
    "internal_transactions",
)
_REPORT_ROW_SOURCES = (
    "fact_public_fund_monthly",
    "silver_cvm_fund_daily",
    "chosen_reports",
)
_MARKET_ROW_SOURCES = ("fact_market_monthly", "silver_market_daily", "quoted_tickers")

# Tables whose per-task memory grows with the input row count, each mapped to its upstream
# lineage, nearest table first.
_INPUT_ROW_SOURCES = {
    "gold_investor_profile_fund_type": _LEDGER_ROW_SOURCES,
    "gold_city_investment": _LEDGER_ROW_SOURCES,
    "silver_cvm_fund_daily": _REPORT_ROW_SOURCES[2:],
    "fact_public_fund_monthly": _REPORT_ROW_SOURCES[1:],
    "gold_public_funds_monthly": _REPORT_ROW_SOURCES,
    "gold_risk_return": _REPORT_ROW_SOURCES,
    "silver_market_daily": _MARKET_ROW_SOURCES[2:],
    "fact_market_monthly": _MARKET_ROW_SOURCES[1:],
    "gold_market_comparison_monthly": _MARKET_ROW_SOURCES,
}


class Tables:
    """A catalog of warehouse tables by name, each built lazily on first access.

    ``Tables(spark, raw_dir)["gold_risk_return"]`` is a single plan from the raw files to the mart.

    Args:
        spark: The Spark session.
        raw_dir: The directory of the raw tables, if any are needed.
        settings: Years, tickers and fund limit.
        given: Prebuilt tables, such as persisted ones, to use instead of deriving them.
            ``listed_funds``, a table of ``fund_cnpj``, is an allowlist of public funds.
        keep: Callback invoked with the name and DataFrame of each derived table. Its result is
            used downstream, which lets a job write each table once and build on the files.
        together: The tables that the caller will compute. If both investor marts are included,
            they share a single per-customer aggregation of the ledger.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str | None = None,
        settings: Settings | None = None,
        given: Mapping[str, DataFrame] | None = None,
        keep: Callable[[str, DataFrame], DataFrame] = lambda name, df: df,
        together: Collection[str] = (),
    ):
        self.spark = spark
        self.settings = settings or Settings(as_of=REPORTING_DATE)
        self.shares_investor_groups = _INVESTOR_MARTS <= set(together)
        self._raw_dir = raw_dir
        self._keep = keep
        self._built = dict(given or {})
        self._failures: dict[str, Exception] = {}
        self._locks = {name: Lock() for name in (*RAW, *_TABLE_BUILDERS, *self._built)}

    def __getitem__(self, name: str) -> DataFrame:
        """Return the table, building it at most once across threads. Failures are cached too."""
        with self._locks[name]:
            if name in self._failures:
                raise self._failures[name]
            if name not in self._built:
                try:
                    self._built[name] = self._build(name)
                except Exception as error:
                    self._failures[name] = error
                    raise
            return self._built[name]

    def available(self, name: str) -> bool:
        """Return whether a table is built or derivable. Without raw data, only marts are derived."""
        if self._raw_dir is not None or name in self._built:
            return True
        return name in MART_INPUTS and all(map(self.available, MART_INPUTS[name]))

    def optional(self, name: str) -> DataFrame | None:
        return self[name] if self.available(name) else None

    def input_rows(self, names: Collection[str]) -> int:
        """Return the maximum row count that any named table sorts or aggregates per customer.

        Rows are counted in the nearest table already built, or else in the source before parsing.
        """
        lineages = [
            (name, *_INPUT_ROW_SOURCES[name])
            for name in names
            if name in _INPUT_ROW_SOURCES
        ]
        sources = {
            next((name for name in lineage if name in self._built), lineage[-1])
            for lineage in lineages
        }
        return max((self[name].count() for name in sorted(sources)), default=0)

    def of_listed_funds(self, name: str) -> DataFrame:
        """Return a public fund table, filtered by the ``listed_funds`` allowlist if provided."""
        return universe.restrict_to_funds(self[name], self._built.get("listed_funds"))

    def of_chosen_funds(self, name: str) -> DataFrame:
        """Like :meth:`of_listed_funds`, but keep only the largest funds if a fund limit is set."""
        if self.settings.fund_limit is None:
            return self.of_listed_funds(name)
        return universe.restrict_to_funds(self[name], self["chosen_funds"])

    def _build(self, name: str) -> DataFrame:
        if name in _TABLE_BUILDERS:
            return self._keep(name, _TABLE_BUILDERS[name](self))
        if self._raw_dir is None:
            raise KeyError(f"{name} is needed, but no folder of raw tables was given")
        return read_raw(self.spark, self._raw_dir, name)


def _build_profile_mart(t: Tables) -> DataFrame:
    groups = t["investor_groups"] if t.shares_investor_groups else None
    return marts.investor_profile_fund_type(
        t["fact_transactions"], t["dim_customer"], t["dim_fund"], groups
    )


def _build_city_mart(t: Tables) -> DataFrame:
    # Duplicate product keys fan out transactions in the groups, but a city must count each once.
    can_reuse_groups = t.shares_investor_groups and _has_unique_fund_keys(t["dim_fund"])
    groups = t["investor_groups"] if can_reuse_groups else None
    return marts.city_investment(t["fact_transactions"], t["dim_customer"], groups)


def _has_unique_fund_keys(funds: DataFrame) -> bool:
    return funds.groupBy("fund_key").count().filter("count > 1").isEmpty()


_TABLE_BUILDERS: dict[str, Callable[[Tables], DataFrame]] = {
    # Typed sources
    "bronze_fund_reports": lambda t: filings.cast_reports(t["fund_daily_reports"]),
    "bronze_fund_registry": lambda t: filings.cast_registry(t["fund_registry"]),
    "indicator_series": lambda t: indicators.read_observations(
        t["indicator_responses"], t.settings.calendar
    ),
    "market_prices": lambda t: market.read_prices(
        t["market_quotes"], t.settings.calendar, t.settings.asset_ticker
    ),
    "quoted_tickers": lambda t: market.extract_tickers(
        t["market_quotes"], t.settings.asset_ticker
    ),
    "chosen_reports": lambda t: universe.restrict_to_files(
        t["bronze_fund_reports"], t.settings.report_months
    ),
    "chosen_funds": lambda t: universe.select_largest_funds(
        t.of_listed_funds("chosen_reports"), t.settings.fund_limit
    ),
    # Silver
    "silver_internal_customers": lambda t: silver.clean_customers(
        t["internal_customers"]
    ),
    "silver_internal_accounts": lambda t: silver.clean_accounts(t["internal_accounts"]),
    "silver_internal_funds": lambda t: t["internal_funds"],
    "silver_internal_transactions": lambda t: silver.clean_transactions(
        t["internal_transactions"]
    ),
    "silver_cvm_fund_daily": lambda t: silver.fund_days(
        t.of_chosen_funds("chosen_reports")
    ),
    "silver_cvm_registry": lambda t: silver.registry(
        t.of_chosen_funds("bronze_fund_registry")
    ),
    "silver_macro_daily": lambda t: silver.build_macro_daily(t["indicator_series"]),
    "silver_market_daily": lambda t: silver.build_market_daily(
        t["market_prices"], t["quoted_tickers"]
    ),
    # Dimensions and facts
    "dim_date": lambda t: star.build_date_dimension(t.spark, t.settings.calendar),
    "dim_customer": lambda t: star.build_customer_dimension(
        t["silver_internal_customers"]
    ),
    "dim_fund": lambda t: star.build_fund_dimension(t["silver_internal_funds"]),
    "fact_transactions": lambda t: star.build_transaction_fact(
        t["silver_internal_transactions"]
    ),
    "fact_public_fund_monthly": lambda t: star.build_public_fund_fact(
        t["silver_cvm_fund_daily"], t["silver_cvm_registry"]
    ),
    "fact_macro_monthly": lambda t: star.build_macro_fact(t["silver_macro_daily"]),
    "fact_market_monthly": lambda t: star.build_market_fact(t["silver_market_daily"]),
    # Marts
    "gold_public_funds_monthly": lambda t: marts.public_funds_monthly(
        t["fact_public_fund_monthly"]
    ),
    "gold_risk_return": lambda t: marts.risk_return(t["fact_public_fund_monthly"]),
    "gold_internal_flows_monthly": lambda t: marts.internal_flows_monthly(
        t["fact_transactions"], t["dim_date"], t["dim_fund"]
    ),
    "investor_groups": lambda t: materialize(
        marts.investor_groups(t["fact_transactions"], t["dim_customer"], t["dim_fund"])
    ),
    "gold_investor_profile_fund_type": _build_profile_mart,
    "gold_city_investment": _build_city_mart,
    "gold_macro_funds_monthly": lambda t: marts.macro_funds_monthly(
        t["fact_macro_monthly"],
        t.optional("gold_internal_flows_monthly"),
        t.optional("fact_public_fund_monthly"),
    ),
    "gold_market_comparison_monthly": lambda t: marts.market_comparison_monthly(
        t["fact_market_monthly"], t.settings.asset_ticker, t.settings.benchmark_ticker
    ),
}
