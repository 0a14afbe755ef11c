"""Declarative schemas for the ten warehouse tables: columns, header aliases, constraints and keys.

Loaders, constraint checks, cascades and readers are all driven by these specs.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

from fundarium.functions.dates import FIRST_YEAR, LAST_YEAR, to_date
from fundarium.functions.numbers import (
    clean_currency,
    clean_percentage,
    to_number,
    to_whole_number,
)
from fundarium.functions.sheets import get_cell_by_header
from fundarium.functions.text import (
    clean_company_name,
    clean_text,
    clean_ticker,
    clean_url,
)

# Allowed values for the three enum columns.
RATINGS = ("STRONG BUY", "BUY", "HOLD", "SELL", "STRONG SELL")
DOCUMENT_TYPES = (
    "ANNUAL_REPORT",
    "CONCALL",
    "INVESTOR_PRES",
    "BSE_FILING",
    "NSE_FILING",
    "OTHER",
)
NOTE_TYPES = ("PRO", "CON")

TIMESTAMP_COLUMNS = ("created_at", "updated_at")
COMPANY_YEAR_KEY = ["company_id", "year"]
COMPANY_DATE_KEY = ["company_id", "price_date"]

_CLEANER_BY_TYPE = {
    "string": clean_text,
    "double": to_number,
    "bigint": to_whole_number,
    "int": to_whole_number,
    "date": to_date,
}


@dataclass(frozen=True)
class Field:
    """A table column definition.

    ``labels`` are sheet header aliases accepted in addition to the column name. ``check`` is a SQL
    predicate, without the leading column name, that non-null values must satisfy. ``cleaner``
    overrides the default cleaning function for the column's type.
    """

    name: str
    type: str = "double"
    labels: tuple[str, ...] = ()
    required: bool = False
    check: str | None = None
    cleaner: Callable[[Column], Column] | None = None

    @property
    def headers(self) -> tuple[str, ...]:
        return (self.name, *self.labels)

    def raw(self) -> Column:
        """Return this field's raw cell from a sheet row."""
        return get_cell_by_header(*self.headers)

    def clean(self, cell: Column) -> Column:
        """Parse a raw cell into a typed value. Integers remain 64-bit until they are validated."""
        return (self.cleaner or _CLEANER_BY_TYPE[self.type])(cell)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table definition: the id column, then ``fields``, then the two audit timestamps.

    ``unique`` holds the named unique keys, natural key first. ``parent`` is the table referenced by
    a foreign key named after its id column. ``conflicts`` holds named SQL predicates that mark a row as invalid.
    """

    name: str
    fields: tuple[Field, ...]
    id_column: str = "id"
    unique: Mapping[str, list[str]] = field(default_factory=dict)
    parent: "TableSpec | None" = None
    conflicts: Mapping[str, str] = field(default_factory=dict)

    def __getitem__(self, name: str) -> Field:
        return {column.name: column for column in self.fields}[name]

    @property
    def types(self) -> dict[str, str]:
        field_types = {column.name: column.type for column in self.fields}
        return {
            self.id_column: "bigint",
            **field_types,
            **dict.fromkeys(TIMESTAMP_COLUMNS, "timestamp"),
        }

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    @property
    def natural_key(self) -> list[str]:
        return next(iter(self.unique.values()))

    @property
    def clustering(self) -> list[str]:
        """The clustering columns, which readers use as lookup keys."""
        return [
            name for name in ("company_id", "year", "price_date") if name in self.types
        ] or [self.id_column]

    @property
    def measures(self) -> list[str]:
        return [
            column.name
            for column in self.fields
            if column.type == "double" or column.name == "volume"
        ]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from ``df`` and cast them to the declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.types.items()
            )
        )


def _one_of(values: tuple[str, ...]) -> str:
    return f"IN ({', '.join(map(repr, values))})"


def _currency_field(name: str, *labels: str, check: str | None = None) -> Field:
    return Field(name, labels=labels, check=check, cleaner=clean_currency)


def _percent_field(name: str, label: str, check: str) -> Field:
    return Field(name, labels=(label,), check=check, cleaner=clean_percentage)


_YEAR_RANGE_CHECK = f"BETWEEN {FIRST_YEAR} AND {LAST_YEAR}"
_COMPANY_ID = Field("company_id", "bigint", required=True)

SECTORS = TableSpec(
    "sectors",
    (Field("sector_name", "string", required=True),),
    id_column="sector_id",
    unique={"sector_name": ["sector_name"]},
)

COMPANIES = TableSpec(
    "companies",
    (
        Field("ticker", "string", ("Ticker",), required=True, cleaner=clean_ticker),
        Field(
            "company_name",
            "string",
            ("Company Name",),
            required=True,
            cleaner=clean_company_name,
        ),
        Field("sector_id", "bigint", required=True),
        Field("isin", "string", ("ISIN",)),
        Field("bse_code", "string", ("BSE Code",)),
        Field("nse_code", "string", ("NSE Code",)),
        _currency_field("market_cap", "Market Cap", check=">= 0"),
        Field("website", "string", ("Website",), cleaner=clean_url),
        Field("listing_date", "date", ("Listing Date",)),
    ),
    id_column="company_id",
    unique={name: [name] for name in ("ticker", "isin", "bse_code", "nse_code")},
    parent=SECTORS,
)


def _annual_table_spec(name: str, *fields: Field) -> TableSpec:
    year = Field("year", "int", required=True, check=_YEAR_RANGE_CHECK)
    return TableSpec(
        name,
        (_COMPANY_ID, year, *fields),
        unique={"company_year": COMPANY_YEAR_KEY},
        parent=COMPANIES,
    )


PROFIT_AND_LOSS = _annual_table_spec(
    "profitandloss",
    _currency_field("sales", "Sales", "Revenue", check=">= 0"),
    _currency_field("expenses", "Expenses"),
    _currency_field("operating_profit", "Operating Profit"),
    _percent_field("opm_percent", "OPM %", check="BETWEEN -100 AND 100"),
    _currency_field("other_income", "Other Income"),
    _currency_field("interest", "Interest", check=">= 0"),
    _currency_field("depreciation", "Depreciation", check=">= 0"),
    _currency_field("profit_before_tax", "Profit before tax"),
    _percent_field("tax_percent", "Tax %", check="BETWEEN -10 AND 100"),
    _currency_field("net_profit", "Net Profit"),
    _currency_field("eps", "EPS in Rs"),
    _percent_field("dividend_payout", "Dividend Payout %", check=">= 0"),
)

BALANCE_SHEET = _annual_table_spec(
    "balancesheet",
    _currency_field("equity_capital", "Equity Capital", check=">= 0"),
    _currency_field("reserves", "Reserves"),
    _currency_field("borrowings", "Borrowings", check=">= 0"),
    _currency_field("other_liabilities", "Other Liabilities"),
    _currency_field("total_liabilities", "Total Liabilities", check=">= 0"),
    _currency_field("fixed_assets", "Fixed Assets", check=">= 0"),
    _currency_field("cwip", "CWIP", check=">= 0"),
    _currency_field("investments", "Investments", check=">= 0"),
    _currency_field("other_assets", "Other Assets"),
    _currency_field("total_assets", "Total Assets", check=">= 0"),
)

CASH_FLOW = _annual_table_spec(
    "cashflow",
    _currency_field("cash_from_operating", "Cash from Operating Activity"),
    _currency_field("cash_from_investing", "Cash from Investing Activity"),
    _currency_field("cash_from_financing", "Cash from Financing Activity"),
    _currency_field("net_cash_flow", "Net Cash Flow"),
)

ANALYSIS = _annual_table_spec(
    "analysis",
    Field("roe"),
    Field("roce"),
    Field("debt_to_equity", check=">= 0"),
    Field("current_ratio", check=">= 0"),
    Field("quick_ratio", check=">= 0"),
    Field("interest_cover"),
    Field("asset_turnover", check=">= 0"),
    Field("analyst_rating", "string", check=_one_of(RATINGS)),
    Field("price_target", check=">= 0"),
)

FINANCIAL_RATIOS = _annual_table_spec(
    "financial_ratios",
    Field("pe_ratio", check="> 0"),
    Field("pb_ratio", check="> 0"),
    Field("ev_ebitda"),
    Field("price_to_sales", check="> 0"),
    Field("dividend_yield", check=">= 0"),
    Field("earnings_yield"),
    Field("peg_ratio"),
    Field("book_value_per_share", check=">= 0"),
)

FILINGS = TableSpec(
    "filings",
    (
        _COMPANY_ID,
        Field("doc_type", "string", required=True, check=_one_of(DOCUMENT_TYPES)),
        Field("year", "int", check=_YEAR_RANGE_CHECK),
        Field("title", "string", required=True),
        Field("url", "string", required=True),
        Field("file_size_kb", "bigint", check=">= 0"),
    ),
    unique={"url": ["url"]},
    parent=COMPANIES,
)

PROS_AND_CONS = TableSpec(
    "prosandcons",
    (
        _COMPANY_ID,
        Field("type", "string", required=True, check=_one_of(NOTE_TYPES)),
        Field("description", "string", required=True),
        Field("year", "int", check=_YEAR_RANGE_CHECK),
        Field("source", "string"),
    ),
    parent=COMPANIES,
)

STOCK_PRICES = TableSpec(
    "stock_prices",
    (
        _COMPANY_ID,
        Field("price_date", "date", ("Date",), required=True),
        Field("open_price", labels=("Open",), check="> 0"),
        Field("high_price", labels=("High",), check="> 0"),
        Field("low_price", labels=("Low",), check="> 0"),
        Field("close_price", labels=("Close",), required=True, check="> 0"),
        Field("volume", "bigint", ("Volume",), check=">= 0"),
        Field("adjusted_close", labels=("Adj Close",), check="> 0"),
    ),
    unique={"company_date": COMPANY_DATE_KEY},
    parent=COMPANIES,
    conflicts={
        "high_below_low": "high_price < low_price",
        "high_below_open": "high_price < open_price",
        "high_below_close": "high_price < close_price",
        "low_above_open": "low_price > open_price",
        "low_above_close": "low_price > close_price",
    },
)

STATEMENTS = (PROFIT_AND_LOSS, BALANCE_SHEET, CASH_FLOW)
ANNUAL_SPECS = (*STATEMENTS, ANALYSIS, FINANCIAL_RATIOS)
CHILD_TABLES = (
    *STATEMENTS,
    STOCK_PRICES,
    ANALYSIS,
    FILINGS,
    PROS_AND_CONS,
    FINANCIAL_RATIOS,
)

# All tables by name, in dependency order (parents first).
TABLES = {spec.name: spec for spec in (SECTORS, COMPANIES, *CHILD_TABLES)}

# Input sheet fields per table, excluding the three statements, which arrive in wide format. Price
# sheets identify companies by ticker and company sheets identify sectors by name; the tables store ids.
PRICE_SHEET_FIELDS = (COMPANIES["ticker"], *STOCK_PRICES.fields[1:])
_SECTOR_NAME = Field("sector_name", "string", ("Sector",))
SHEET_FIELDS = {
    SECTORS.name: (Field("sector_id", "bigint"), *SECTORS.fields),
    COMPANIES.name: tuple(
        _SECTOR_NAME if column.name == "sector_id" else column
        for column in COMPANIES.fields
    ),
    STOCK_PRICES.name: PRICE_SHEET_FIELDS,
    **{
        spec.name: spec.fields
        for spec in (ANALYSIS, FILINGS, PROS_AND_CONS, FINANCIAL_RATIOS)
    },
}
