"""Row-level data-quality rules. A row passes a rule if any of the rule's inputs is null."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import starmap
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundarium.functions.numbers import round_half_away
from fundarium.functions.text import NOT_SPACE
from fundarium.operators.constraints import violates_any_rule
from fundarium.plans.quality.failures import (
    build_failure_columns,
    format_row_identifier,
)
from fundarium.plans.quality.suite import CRITICAL, WARNING, Thresholds
from fundarium.schema import COMPANY_YEAR_KEY, STOCK_PRICES

# Matches the scheme, a non-delimiter first host character, any single character, then only non-whitespace.
_WELL_FORMED_URL = rf"\A(?i:https?)://[{NOT_SPACE}&&[^/$.?#]][^\n]{NOT_SPACE}*+\z"
_REPORTED_URL_LENGTH = 120


@dataclass(frozen=True)
class RowCheck:
    """A rule's failure condition (``fails``) and report fields. Rows are identified by company and year by default."""

    fails: Column
    severity: str
    column_name: str
    expected: Column | str
    actual: Column
    row_identifier: Column | None = None


def _format_measures(template: str, *measures: Column | str) -> Column:
    """Replace each '{}' in the template with a measure formatted to exactly two decimal places."""
    return F.format_string(
        template.replace("%", "%%").replace("{}", "%.2f"),
        *map(round_half_away, measures),
    )


def _build_balance_check(limits: Thresholds) -> RowCheck:
    relative_diff = F.expr(
        "try_divide(abs(total_assets - total_liabilities), abs(total_assets))"
    )
    return RowCheck(
        relative_diff > limits.balance_gap,
        CRITICAL,
        "total_assets vs total_liabilities",
        f"assets ≈ liabilities (within {limits.balance_gap * 100:g}%)",
        _format_measures(
            "diff={}%  assets={}  liab={}",
            relative_diff * 100,
            "total_assets",
            "total_liabilities",
        ),
    )


def _build_margin_check(limits: Thresholds) -> RowCheck:
    computed_margin = F.try_divide("operating_profit", "sales") * 100
    fails = F.abs(computed_margin - F.col("opm_percent")) > limits.margin_points
    return RowCheck(
        fails,
        WARNING,
        "opm_percent",
        _format_measures("computed={}%", computed_margin),
        _format_measures("stored={}%", "opm_percent"),
    )


def _check_positive_sales(limits: Thresholds) -> RowCheck:
    return RowCheck(
        F.col("sales") <= 0, CRITICAL, "sales", "> 0", _format_measures("{}", "sales")
    )


def _check_net_cash_flow(limits: Thresholds) -> RowCheck:
    computed_net = F.expr(
        "cash_from_operating + cash_from_investing + cash_from_financing"
    )
    stored_net = F.col("net_cash_flow")
    relative_diff = F.abs(computed_net - stored_net) / F.when(
        stored_net == 0, 1.0
    ).otherwise(F.abs(stored_net))
    return RowCheck(
        relative_diff > limits.cash_gap,
        WARNING,
        "net_cash_flow",
        _format_measures("sum={}", computed_net),
        _format_measures("stored={}", stored_net),
    )


def _check_tax_rate(limits: Thresholds) -> RowCheck:
    min_rate = limits.lowest_tax_rate
    max_rate = limits.highest_tax_rate
    fails = ~F.col("tax_percent").between(min_rate, max_rate)
    return RowCheck(
        fails,
        WARNING,
        "tax_percent",
        f"between {min_rate:g} and {max_rate:g}",
        _format_measures("{}", "tax_percent"),
    )


def _check_dividend_payout(limits: Thresholds) -> RowCheck:
    return RowCheck(
        F.col("dividend_payout") < 0,
        WARNING,
        "dividend_payout",
        ">= 0",
        _format_measures("{}", "dividend_payout"),
    )


def _check_url_format(limits: Thresholds) -> RowCheck:
    truncated_url = F.substring("url", 1, _REPORTED_URL_LENGTH)
    return RowCheck(
        ~F.col("url").rlike(_WELL_FORMED_URL),
        WARNING,
        "url",
        "valid http/https URL",
        truncated_url,
        format_row_identifier("id"),
    )


def _check_eps_sign(limits: Thresholds) -> RowCheck:
    fails = F.expr("net_profit > 0 AND eps < 0 OR net_profit < 0 AND eps > 0")
    return RowCheck(
        fails,
        WARNING,
        "eps",
        "same sign as net_profit",
        _format_measures("net_profit={}, eps={}", "net_profit", "eps"),
    )


def has_inconsistent_ohlc() -> Column:
    """Return whether all four OHLC prices are non-null and violate an ordering constraint."""
    all_not_null = " AND ".join(
        f"{name}_price IS NOT NULL" for name in ("open", "high", "low", "close")
    )
    return F.expr(all_not_null) & violates_any_rule(STOCK_PRICES.conflicts)


def _check_ohlc_consistency(limits: Thresholds) -> RowCheck:
    def format_violation(condition: str) -> Column:
        left, comparison, right = condition.split()
        template = f"{left}({{}}) {comparison} {right}({{}})".replace("_price", "")
        return F.when(F.expr(condition), _format_measures(template, left, right))

    return RowCheck(
        has_inconsistent_ohlc(),
        CRITICAL,
        "OHLC",
        "high >= open/close/low; low <= open/close",
        F.concat_ws("; ", *map(format_violation, STOCK_PRICES.conflicts.values())),
        format_row_identifier("company_id", date="price_date"),
    )


# Table name -> rule ID -> factory that builds the check from the given thresholds.
ROW_RULES: dict[str, dict[str, Callable[[Thresholds], RowCheck]]] = {
    "profitandloss": {
        "DQ-05": _build_margin_check,
        "DQ-06": _check_positive_sales,
        "DQ-08": _check_tax_rate,
        "DQ-09": _check_dividend_payout,
        "DQ-11": _check_eps_sign,
    },
    "balancesheet": {"DQ-04": _build_balance_check},
    "cashflow": {"DQ-07": _check_net_cash_flow},
    "filings": {"DQ-10": _check_url_format},
    "stock_prices": {"DQ-13": _check_ohlc_consistency},
}


def evaluate_row_checks(
    df: DataFrame, table: str, checks: Mapping[str, RowCheck]
) -> DataFrame:
    """Return one failure record, including ``company_id``, per row and failed check. All checks share one scan."""

    def build_failure_struct(rule_id: str, check: RowCheck) -> Column:
        row_identifier = (
            format_row_identifier(*COMPANY_YEAR_KEY)
            if check.row_identifier is None
            else check.row_identifier
        )
        fields = {
            **vars(check),
            "rule_id": rule_id,
            "table_name": table,
            "row_identifier": row_identifier,
        }
        return F.when(
            F.col("broken") == rule_id, F.struct(*build_failure_columns(**fields))
        )

    failed_rule_ids = F.array(
        *(F.when(check.fails, rule_id) for rule_id, check in checks.items())
    )
    invalid_df = df.filter(reduce(or_, (check.fails for check in checks.values())))
    exploded_df = invalid_df.withColumn("broken", F.explode(failed_rule_ids)).filter(
        "broken IS NOT NULL"
    )
    failures_df = exploded_df.select(
        F.coalesce(*starmap(build_failure_struct, checks.items())).alias("failure"),
        "company_id",
    )
    return failures_df.select("failure.*", "company_id")
