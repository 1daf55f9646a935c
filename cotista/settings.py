"""Run configuration and the business labels used in the source data."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

# Labels as spelled in the source data. Matching is sensitive to case, accents and whitespace.
SUBSCRIPTION = "Aplicacao"
REDEMPTION = "Resgate"
FIXED_INCOME = "Renda Fixa"
OPERATING_STATUS = "EM FUNCIONAMENTO NORMAL"
INVESTOR_PROFILES = ("Conservador", "Moderado", "Arrojado")
FUND_TYPES = (FIXED_INCOME, "Multimercado", "Acoes", "FII")
RISK_BUCKETS = ("Baixo", "Medio", "Medio-alto", "Alto")

# Default year range for the calendar, macro series and market prices.
DEFAULT_START_YEAR, DEFAULT_END_YEAR = 2021, 2026
# As-of date for the named queries, fixed so their results are reproducible.
REPORTING_DATE = date(2026, 12, 15)
# Default number of public funds to keep when a run uses a fund limit.
DEFAULT_FUND_LIMIT = 80


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"The period starts on {self.start}, after its end on {self.end}"
            )

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1


@dataclass(frozen=True)
class Settings:
    """Configuration for a pipeline run.

    Attributes:
        start_year: First year of the calendar, macro series and market prices.
        end_year: Last year of that range. Setting either year also filters report files by month.
        as_of: The run date; reports for later months aren't expected yet.
        fund_limit: Keep only this many of the largest public funds; ``None`` keeps all.
        asset_ticker: Ticker of the listed fund to compare with the benchmark.
        benchmark_ticker: Ticker of the benchmark index.
    """

    start_year: int | None = None
    end_year: int | None = None
    as_of: date = field(default_factory=date.today)
    fund_limit: int | None = None
    asset_ticker: str = "ZQRI11.SA"
    benchmark_ticker: str = "^ZQBX"

    def __post_init__(self) -> None:
        if self.calendar.start > self.as_of:
            raise ValueError(
                f"The year range starts on {self.calendar.start}, after {self.as_of}"
            )
        if self.fund_limit is not None and self.fund_limit <= 0:
            raise ValueError(f"The fund limit must be positive, not {self.fund_limit}")

    @property
    def calendar(self) -> Period:
        start_year = DEFAULT_START_YEAR if self.start_year is None else self.start_year
        end_year = DEFAULT_END_YEAR if self.end_year is None else self.end_year
        return Period(date(start_year, 1, 1), date(end_year, 12, 31))

    @property
    def report_months(self) -> Period | None:
        """The period used to filter report files by month, or ``None`` to include all files."""
        return (
            None if self.start_year is None and self.end_year is None else self.calendar
        )
