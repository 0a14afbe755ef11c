"""Data quality suite: the sixteen rules, the tables and columns they apply to, and their thresholds."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from fundarium.schema import TABLES

CRITICAL = "CRITICAL"
WARNING = "WARNING"

# Rule ID -> failure description.
RULES = {
    "DQ-01": "A primary key value occurs more than once.",
    "DQ-02": "A company has more than one row for a fiscal year.",
    "DQ-03": "The row refers to a parent that does not exist.",
    "DQ-04": "The balance sheet does not balance.",
    "DQ-05": "The stored operating margin disagrees with operating profit over sales.",
    "DQ-06": "Sales are zero or negative.",
    "DQ-07": "The three cash flows do not add up to the net cash flow.",
    "DQ-08": "The tax rate is outside the allowed range.",
    "DQ-09": "The dividend payout is negative.",
    "DQ-10": "The link is not a well-formed web address.",
    "DQ-11": "Earnings per share and net profit have opposite signs.",
    "DQ-12": "The company has too few fiscal years on record.",
    "DQ-13": "The day's high, low, open and close contradict each other.",
    "DQ-14": "A column that must be filled has missing values.",
    "DQ-15": "A natural key occurs more than once.",
    "DQ-16": "The table holds fewer rows than expected.",
}

PRIMARY_KEYS = {
    "companies": "company_id",
    "profitandloss": "id",
    "balancesheet": "id",
    "cashflow": "id",
    "stock_prices": "id",
    "financial_ratios": "id",
    "filings": "id",
    "prosandcons": "id",
}

ANNUAL_TABLES = (
    "profitandloss",
    "balancesheet",
    "cashflow",
    "analysis",
    "financial_ratios",
)

FOREIGN_KEY_TABLES = tuple(name for name, spec in TABLES.items() if spec.parent)

# Tables checked for a minimum number of fiscal years per company.
HISTORY_CHECK_TABLES = ("profitandloss",)

# Table -> required column -> severity of a null value.
REQUIRED_COLUMNS = {
    "companies": {"ticker": CRITICAL, "company_name": CRITICAL, "sector_id": CRITICAL},
    "profitandloss": {"sales": WARNING, "net_profit": WARNING},
    "balancesheet": {"total_assets": WARNING},
    "stock_prices": {"close_price": CRITICAL, "price_date": CRITICAL},
}

# Tables checked for duplicate natural keys.
NATURAL_KEY_TABLES = (
    "companies",
    "profitandloss",
    "balancesheet",
    "cashflow",
    "stock_prices",
    "financial_ratios",
)

# Minimum row count expected in a fully loaded table.
MIN_ROW_COUNTS = {
    "companies": 50,
    "profitandloss": 250,
    "balancesheet": 250,
    "cashflow": 250,
    "stock_prices": 1000,
    "financial_ratios": 100,
}


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the data quality rules. Bounds are inclusive: a value equal to a threshold passes."""

    balance_gap: float = 0.01
    margin_points: float = 1.0
    cash_gap: float = 0.05
    lowest_tax_rate: float = -10.0
    highest_tax_rate: float = 100.0
    min_years: int = 3
    min_rows: Mapping[str, int] = field(default_factory=MIN_ROW_COUNTS.copy)
    required_values: Mapping[str, Mapping[str, str]] = field(
        default_factory=REQUIRED_COLUMNS.copy
    )


DEFAULT_THRESHOLDS = Thresholds()
