"""Schema and grain of every raw, silver and gold table."""

from __future__ import annotations

from dataclasses import dataclass

MONEY = "decimal(20,2)"


@dataclass(frozen=True)
class TableSchema:
    """Column types in output order, and the primary key (empty if duplicates are allowed)."""

    columns: dict[str, str]
    key: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )


def table(*key: str, **columns: str) -> TableSchema:
    """Build a table schema from its key columns, followed by every column as ``name=type``."""
    return TableSchema(columns, key)


RAW = {
    "internal_transactions": table(
        transaction_id="bigint",
        account_id="bigint",
        customer_id="bigint",
        fund_key="string",
        transaction_date="string",
        transaction_type="string",
        amount="string",
        export_date="date",
    ),
    "internal_customers": table(
        "customer_id",
        customer_id="bigint",
        customer_name="string",
        investor_profile="string",
        city="string",
        state="string",
        birth_date="string",
        signup_date="string",
    ),
    "internal_accounts": table(
        "account_id",
        account_id="bigint",
        customer_id="bigint",
        account_open_date="string",
        channel="string",
    ),
    "internal_funds": table(
        "fund_key",
        fund_key="string",
        fund_name="string",
        fund_type="string",
        risk_bucket="string",
        ticker="string",
    ),
    "fund_daily_reports": table(
        "report_seq",
        report_seq="bigint",
        source_month="date",
        cnpj_fundo="string",
        dt_comptc="string",
        vl_total="string",
        vl_quota="string",
        vl_patrim_liq="string",
        captc_dia="string",
        resg_dia="string",
        nr_cotst="string",
    ),
    "fund_registry": table(
        "registry_seq",
        registry_seq="bigint",
        cnpj_fundo="string",
        denom_social="string",
        sit="string",
        classe="string",
        dt_reg="string",
        dt_const="string",
        dt_cancel="string",
    ),
    "report_files": table("file_path", file_path="string", content="binary"),
    "registry_files": table("file_path", file_path="string", content="binary"),
    "indicator_responses": table(
        "response_id", response_id="bigint", series_code="int", body="string"
    ),
    "market_quotes": table(
        "quote_id",
        quote_id="bigint",
        quote_time="string",
        closes="array<struct<ticker:string,adj_close:double>>",
        single_close="double",
    ),
}

_CUSTOMER_SCHEMA = table(
    "customer_id",
    customer_id="bigint",
    customer_name="string",
    investor_profile="string",
    city="string",
    state="string",
    birth_date="date",
    signup_date="date",
)

FILING_MEASURES = {
    "total_assets": MONEY,
    "share_value": "double",
    "net_worth": MONEY,
    "daily_application": MONEY,
    "daily_redemption": MONEY,
    "quota_holders": "bigint",
}

SILVER = {
    "silver_internal_customers": _CUSTOMER_SCHEMA,
    "silver_internal_accounts": table(
        "account_id",
        account_id="bigint",
        customer_id="bigint",
        account_open_date="date",
        channel="string",
    ),
    "silver_internal_funds": RAW["internal_funds"],
    "silver_internal_transactions": table(
        transaction_id="bigint",
        account_id="bigint",
        customer_id="bigint",
        fund_key="string",
        transaction_date="date",
        transaction_type="string",
        amount=MONEY,
    ),
    "silver_cvm_fund_daily": table(
        "report_seq",
        report_seq="bigint",
        fund_cnpj="string",
        date="date",
        **FILING_MEASURES,
        date_key="int",
        month_start="date",
        daily_net_flow=MONEY,
        daily_return="double",
    ),
    "silver_cvm_registry": table(
        "fund_cnpj",
        fund_cnpj="string",
        public_fund_name="string",
        status="string",
        public_fund_class="string",
        registry_date="date",
        constitution_date="date",
        cancel_date="date",
    ),
    "silver_macro_daily": table(
        "date",
        date="date",
        selic_daily_pct="double",
        ipca_monthly_pct="double",
        month="date",
    ),
    "silver_market_daily": table(
        "quote_id",
        "position",
        quote_id="bigint",
        position="int",
        date="date",
        ticker="string",
        close="double",
        month="date",
        daily_return="double",
    ),
}

_FUND_MONTH_COLUMNS = {
    "fund_cnpj": "string",
    "month_start": "date",
    "net_worth": MONEY,
    "monthly_application": MONEY,
    "monthly_redemption": MONEY,
    "monthly_net_flow": MONEY,
    "quota_holders": "bigint",
    "monthly_return": "double",
    "volatility": "double",
    "public_fund_name": "string",
}

MODEL = {
    "dim_date": table(
        "date_key",
        date_key="int",
        date="date",
        year="int",
        quarter="int",
        month="int",
        month_start="date",
        month_name="string",
    ),
    "dim_customer": _CUSTOMER_SCHEMA,
    "dim_fund": table(
        "fund_key",
        fund_key="string",
        fund_name="string",
        fund_type="string",
        risk_bucket="string",
    ),
    "fact_transactions": table(
        transaction_id="bigint",
        date_key="int",
        customer_id="bigint",
        account_id="bigint",
        fund_key="string",
        transaction_type="string",
        amount=MONEY,
        application_amount=MONEY,
        redemption_amount=MONEY,
        net_flow_amount=MONEY,
    ),
    "fact_public_fund_monthly": table(
        "fund_cnpj", "month_start", **_FUND_MONTH_COLUMNS
    ),
    "fact_macro_monthly": table(
        "month_start",
        month_start="date",
        selic_monthly_pct="double",
        ipca_monthly_pct="double",
    ),
    "fact_market_monthly": table(
        "ticker",
        "month_start",
        ticker="string",
        month_start="date",
        month_close="double",
        monthly_return="double",
        volatility="double",
    ),
}

_FLOW_COLUMNS = {"applications": MONEY, "redemptions": MONEY, "net_flow_amount": MONEY}

MARTS = {
    "gold_public_funds_monthly": table(
        "fund_cnpj",
        "month_start",
        **_FUND_MONTH_COLUMNS,
        return_index_base_100="double",
        accumulated_return="double",
    ),
    "gold_risk_return": table(
        "fund_cnpj",
        fund_cnpj="string",
        public_fund_name="string",
        avg_monthly_return="double",
        accumulated_return="double",
        avg_daily_volatility="double",
        last_net_worth=MONEY,
        total_net_flow=MONEY,
        months_count="bigint",
        return_risk_ratio="double",
    ),
    "gold_internal_flows_monthly": table(
        "month_start",
        "fund_key",
        month_start="date",
        year="int",
        month="int",
        fund_key="string",
        fund_name="string",
        fund_type="string",
        **_FLOW_COLUMNS,
        transaction_count="bigint",
    ),
    "gold_investor_profile_fund_type": table(
        "fund_type",
        "investor_profile",
        fund_type="string",
        investor_profile="string",
        **_FLOW_COLUMNS,
        investor_count="bigint",
        transaction_count="bigint",
    ),
    "gold_city_investment": table(
        "state",
        "city",
        state="string",
        city="string",
        **_FLOW_COLUMNS,
        investor_count="bigint",
        transaction_count="bigint",
    ),
    "gold_macro_funds_monthly": table(
        "month_start",
        month_start="date",
        selic_monthly_pct="double",
        ipca_monthly_pct="double",
        renda_fixa_applications=MONEY,
        renda_fixa_redemptions=MONEY,
        renda_fixa_net_flow=MONEY,
        avg_public_fund_return="double",
        avg_public_fund_volatility="double",
        total_public_net_flow=MONEY,
    ),
    "gold_market_comparison_monthly": table(
        "month_start",
        month_start="date",
        asset_return="double",
        benchmark_return="double",
        asset_minus_benchmark_return="double",
        asset_index_base_100="double",
        benchmark_index_base_100="double",
    ),
}

GOLD = MODEL | MARTS
SCHEMAS = RAW | SILVER | GOLD
