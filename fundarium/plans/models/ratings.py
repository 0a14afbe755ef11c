"""Prediction of analyst ratings from each company year's key ratios."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundarium.functions.numbers import signed_log
from fundarium.operators.dedup import deduplicate_by_period
from fundarium.plans.models.classifier import classify
from fundarium.schema import COMPANY_YEAR_KEY, RATINGS
from fundarium.sources.warehouse import Source, open_tables

RATIOS = (
    "roe",
    "roce",
    "debt_to_equity",
    "current_ratio",
    "quick_ratio",
    "interest_cover",
    "asset_turnover",
)


def _build_features() -> Column:
    """Encode each ratio on two signed log scales, which dampen outliers of either sign, plus a null indicator."""
    scaled_ratios = [
        signed_log(F.coalesce(name, F.lit(0.0)) / scale)
        for name in RATIOS
        for scale in (1, 20)
    ]
    null_indicators = [F.isnull(name).cast("double") for name in RATIOS]
    return array_to_vector(F.array(*scaled_ratios, *null_indicators))


def predict_analyst_rating(
    spark: SparkSession, source: Source, last_training_year: int = 2021
) -> DataFrame:
    """Train a multinomial logistic regression on years through ``last_training_year`` and predict later ratings."""
    df = deduplicate_by_period(
        open_tables(spark, source)["analysis"], "year", *RATIOS, "analyst_rating"
    )
    rating = F.col("analyst_rating")
    df = df.withColumns(
        {
            "features": _build_features(),
            "actual_rating": F.when(rating.isin(*RATINGS), rating),
        }
    )
    is_training = F.col("year") <= last_training_year
    estimator = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=30)
    predictions_df = classify(
        df.filter(is_training),
        df.filter(~is_training),
        estimator,
        "actual_rating",
        RATINGS,
        fallback="HOLD",
    )
    return predictions_df.select(
        *COMPANY_YEAR_KEY, "actual_rating", F.col("predicted").alias("predicted_rating")
    )
