"""Shared helper for fitting an MLlib classifier and predicting labels."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def classify(
    train_df: DataFrame,
    inference_df: DataFrame,
    estimator: Estimator,
    label_col: str,
    labels: Sequence[str],
    fallback: str,
) -> DataFrame:
    """Fit on the ``features`` column of ``train_df`` and add ``predicted``, one of ``labels``, to ``inference_df``.

    Predict ``fallback`` if there are no labelled training rows. If they all share one label, predict that label.
    """
    labelled_df = train_df.filter(F.col(label_col).isin(*labels))
    observed_labels = sorted(
        row[label_col] for row in labelled_df.select(label_col).distinct().collect()
    )
    if len(observed_labels) < 2:
        return inference_df.withColumn(
            "predicted", F.lit(observed_labels[0] if observed_labels else fallback)
        )

    # Declaring all labels in the metadata fixes the number of classes. A logistic model that saw only two would
    # hold a reference to the session in its training summary, which cannot always be serialized to executors.
    label_array = F.lit(list(labels))
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(labels)}}
    label_index = (
        (F.array_position(label_array, F.col(label_col)) - 1)
        .cast("double")
        .alias("label", metadata=label_metadata)
    )
    model = estimator.fit(labelled_df.select(label_index, "features"))
    return model.transform(inference_df).withColumn(
        "predicted", F.get(label_array, F.col("prediction").cast("int"))
    )
