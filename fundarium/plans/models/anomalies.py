"""Anomaly detection for likely data-entry errors that pass every rule-based check.

Each measure is compared with a baseline from the company's other years or from the rest of its statement.
With fewer than two other years, it is also compared with a baseline from the sector's median ratio to
company size, and the lower of the two scores is used. Deviations are normalized by the typical deviation
per sector and measure, and each company year takes the highest score among its measures.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundarium.functions.numbers import signed_log
from fundarium.operators.constraints import violates_any_rule, build_row_rules
from fundarium.operators.dedup import deduplicate_by_period
from fundarium.operators.joins import join_lookup
from fundarium.operators.numbering import with_preceding_sum
from fundarium.plans.quality.row_rules import ROW_RULES
from fundarium.plans.quality.suite import DEFAULT_THRESHOLDS
from fundarium.schema import COMPANY_YEAR_KEY, STATEMENTS, TableSpec
from fundarium.sources.scratch import Scratch
from fundarium.sources.warehouse import Source, Tables, open_tables

# Slowly changing measures. Their baseline is the median over the two preceding and two following years.
_STABLE_MEASURES = (
    "sales",
    "expenses",
    "other_income",
    "interest",
    "depreciation",
    "equity_capital",
    "borrowings",
    "other_liabilities",
    "fixed_assets",
    "cwip",
    "investments",
    "other_assets",
    "total_assets",
    "gross_cash_flow",
    "implied_shares",
)
_HELPER_MEASURES = {
    "gross_cash_flow": "abs(cash_from_operating) + abs(cash_from_investing) + abs(cash_from_financing)",
    "implied_shares": "if(abs(eps) >= 0.1 AND abs(net_profit) >= 0.1, net_profit / eps, NULL)",
    "size": "greatest(abs(sales), abs(total_assets))",
}

# Volatile measures that can be derived from other columns of the same statement.
_DERIVED_MEASURES = {
    "operating_profit": "sales - expenses",
    "profit_before_tax": "operating_profit + other_income - interest - depreciation",
    "net_profit": "profit_before_tax * (1 - tax_percent / 100)",
    "reserves": "total_liabilities - equity_capital - borrowings - other_liabilities",
}

_SCORED_MEASURES = (*_STABLE_MEASURES, *_DERIVED_MEASURES)
_ID_COLUMNS = ("company_id", "ticker", "sector_id", "year")
_PEER_GROUP_KEY = ["sector_id", "figure"]
_BASELINES = ("own", "sector")

# Differences below this fraction of company size are dampened, however small the measure itself is.
_MATERIALITY_THRESHOLD = 0.005
# The typical deviation is this quantile of the observed deviations, floored at the minimum below.
_TYPICAL_DEVIATION_QUANTILE = 0.9
_MIN_TYPICAL_DEVIATION = 0.15
# The number of observations at which a sector's own estimate and the all-sector mean have equal weight.
_SECTOR_PRIOR_WEIGHT = 50


def _get_valid_company_years(tables: Tables) -> DataFrame:
    """Join the three statements, keeping the years of known companies that pass every row-level rule."""

    def prepare_statement(spec: TableSpec) -> DataFrame:
        fail_conditions = (
            make_check(DEFAULT_THRESHOLDS).fails
            for make_check in ROW_RULES[spec.name].values()
        )
        is_invalid = reduce(
            lambda left, right: left | right,
            fail_conditions,
            violates_any_rule(build_row_rules(spec)),
        )
        return (
            deduplicate_by_period(tables[spec.name], "year", *spec.measures)
            .drop("id")
            .withColumn(spec.name, is_invalid)
        )

    joined_df = reduce(
        lambda left, right: left.join(right, COMPANY_YEAR_KEY, "full"),
        map(prepare_statement, STATEMENTS),
    )
    valid_df = joined_df.filter(
        f"({' OR '.join(spec.name for spec in STATEMENTS)}) IS NOT TRUE"
    )
    companies_df = (
        tables["companies"]
        .select("company_id", "ticker", "sector_id")
        .dropDuplicates(["company_id"])
    )
    return valid_df.join(companies_df, "company_id")


def _leave_one_out_median(measure: str) -> str:
    """Return SQL for the median of a measure over the other years in the window.

    With two middle values, use the one closer to the reported value, since the other may be a typo.
    """
    low = "get(known, (size(known) - 1) DIV 2)"
    high = "get(known, size(known) DIV 2)"
    closest = f"if(abs({measure}) > sqrt(abs({low} * {high})), {high}, {low})"
    return f"transform(array(sort_array(array_compact(others.{measure}))), known -> {closest})[0]"


def _unpivot_measures(df: DataFrame) -> DataFrame:
    """Unpivot to one row per company year and measure.

    ``own`` is the company's own baseline, and ``few`` flags medians based on fewer than two other years.
    """
    window = Window.partitionBy("company_id").orderBy("year").rowsBetween(-2, 2)
    df = df.withColumns(
        {name: F.expr(formula) for name, formula in _HELPER_MEASURES.items()}
    )
    df = df.withColumn(
        "nearby",
        F.collect_list(F.struct("year", *_STABLE_MEASURES, "size")).over(window),
    )
    df = df.withColumn(
        "others", F.filter("nearby", lambda other: other["year"] != F.col("year"))
    )

    stable_exprs = (
        f"'{name}', {name}, {_leave_one_out_median(name)}, size(array_compact(others.{name})) < 2"
        for name in _STABLE_MEASURES
    )
    derived_exprs = (
        f"'{name}', {name}, {formula}, false"
        for name, formula in _DERIVED_MEASURES.items()
    )
    stack_expr = f"stack({len(_SCORED_MEASURES)}, {', '.join([*stable_exprs, *derived_exprs])}) AS (figure, reported, own, few)"
    return df.selectExpr(*_ID_COLUMNS, "size", stack_expr).filter(
        "reported IS NOT NULL"
    )


def _compute_sector_median_ratios(measures_df: DataFrame) -> DataFrame:
    """Compute the median ratio of each stable monetary measure to company size, per sector."""
    monetary_df = measures_df.filter(
        F.col("figure").isin(*_STABLE_MEASURES) & _is_monetary()
    )
    return monetary_df.groupBy(_PEER_GROUP_KEY).agg(
        F.percentile_approx(F.try_divide("reported", "size"), 0.5, 1000).alias("ratio")
    )


def _is_monetary() -> Column:
    """Return whether the measure is monetary. Share counts are not, so company size does not predict them."""
    return F.col("figure") != "implied_shares"


def _log_deviation(expected_col: str) -> Column:
    """Return the absolute difference between the reported and expected values on a signed log scale."""
    scale = F.greatest(
        F.when(_is_monetary(), F.col("size") * _MATERIALITY_THRESHOLD), F.lit(0.01)
    )
    return F.abs(
        signed_log(F.col("reported") / scale) - signed_log(F.col(expected_col) / scale)
    )


def _compute_typical_deviations(measures_df: DataFrame) -> DataFrame:
    """Compute the typical deviation per sector, measure and baseline, shrinking small sectors toward the overall mean."""
    sector_stats_df = measures_df.groupBy(_PEER_GROUP_KEY).agg(
        *(
            F.percentile_approx(
                _log_deviation(baseline), _TYPICAL_DEVIATION_QUANTILE, 1000
            ).alias(f"usual_{baseline}")
            for baseline in _BASELINES
        ),
        *(F.count(baseline).alias(f"seen_{baseline}") for baseline in _BASELINES),
    )

    def smooth_deviation(baseline: str) -> Column:
        sample_size = F.col(f"seen_{baseline}")
        measure_window = Window.partitionBy("figure")
        weighted_deviation = F.coalesce(
            F.col(f"usual_{baseline}") * sample_size, F.lit(0.0)
        )
        overall_mean = F.try_divide(
            F.sum(weighted_deviation).over(measure_window),
            F.sum(sample_size).over(measure_window),
        )
        smoothed = (weighted_deviation + overall_mean * _SECTOR_PRIOR_WEIGHT) / (
            sample_size + _SECTOR_PRIOR_WEIGHT
        )
        return F.greatest(smoothed, F.lit(_MIN_TYPICAL_DEVIATION)).alias(
            f"normal_{baseline}"
        )

    return sector_stats_df.select(*_PEER_GROUP_KEY, *map(smooth_deviation, _BASELINES))


def _anomaly_struct(baseline: str) -> Column:
    score = (_log_deviation(baseline) / F.col(f"normal_{baseline}")).alias(
        "anomaly_score"
    )
    return F.when(
        F.isnotnull(baseline),
        F.struct(score, "figure", "reported", F.col(baseline).alias("expected")),
    )


def score_statement_anomalies(
    spark: SparkSession, source: Source, score_threshold: float = 5.0
) -> DataFrame:
    """Rank every company year that passes the row-level rules by its most anomalous measure.

    ``anomaly_score`` is that measure's deviation as a multiple of the sector's typical deviation. Each row includes
    the measure name (``figure``) and its ``reported`` and ``expected`` values, for checking against the filing.
    """
    with Scratch(spark) as scratch:
        measures_df = scratch.keep(
            _unpivot_measures(_get_valid_company_years(open_tables(spark, source)))
        )
        # Materializing the sector aggregates gives them a known size, so Spark broadcasts them and avoids skew on sector.
        measures_df = join_lookup(
            measures_df,
            scratch.keep(_compute_sector_median_ratios(measures_df)),
            _PEER_GROUP_KEY,
        )
        measures_df = measures_df.withColumn("sector", F.col("ratio") * F.col("size"))
        scored_df = join_lookup(
            measures_df,
            scratch.keep(_compute_typical_deviations(measures_df)),
            _PEER_GROUP_KEY,
        )

        anomaly = F.least(
            _anomaly_struct("own"), F.when(F.col("few"), _anomaly_struct("sector"))
        )
        top_anomaly_df = (
            scored_df.groupBy(*_ID_COLUMNS)
            .agg(F.max(anomaly).alias("worst"))
            .filter("worst IS NOT NULL")
        )
        top_anomaly_df = top_anomaly_df.select(*_ID_COLUMNS, "worst.*")
        ranked_df = with_preceding_sum(
            top_anomaly_df,
            [F.desc("anomaly_score"), *COMPANY_YEAR_KEY],
            F.lit(1),
            "ahead",
            scratch,
        )
        is_suspect = (F.col("anomaly_score") > score_threshold).alias("suspect")
        return Scratch(spark).keep(
            ranked_df.select(
                (F.col("ahead") + 1).alias("anomaly_rank"),
                *top_anomaly_df.columns,
                is_suspect,
            )
        )
