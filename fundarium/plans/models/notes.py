"""Text classification of analyst notes as pros or cons."""

from datetime import UTC, datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundarium.plans.models.classifier import classify
from fundarium.schema import NOTE_TYPES
from fundarium.sources.warehouse import Source, open_tables

TRAINING_CUTOFF = datetime(2023, 1, 1, tzinfo=UTC)


def _with_features(notes_df: DataFrame) -> DataFrame:
    """Add binary hashed unigram and bigram features from the full text of each note.

    Bigrams matter because 'rose' is positive after 'sales' and negative after 'debt'. Feature hashing
    needs no vocabulary, so the model size does not grow with the corpus.
    """
    tokens = F.regexp_extract_all(
        F.lower(F.upper(F.lower("description"))), F.lit(r"[\p{L}\p{M}]++"), 0
    )
    bigrams_df = NGram(n=2, inputCol="words", outputCol="pairs").transform(
        notes_df.withColumn("words", tokens)
    )
    terms_df = bigrams_df.withColumn("terms", F.concat("words", "pairs"))
    return HashingTF(
        inputCol="terms", outputCol="features", binary=True, numFeatures=1 << 18
    ).transform(terms_df)


def classify_note_type(
    spark: SparkSession, source: Source, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a naive Bayes model on the labelled notes created before ``cutoff`` and classify the remaining notes."""
    notes_df = open_tables(spark, source)["prosandcons"].filter("description <> ''")
    notes_df = notes_df.withColumn(
        "actual_type", F.when(F.col("type").isin(*NOTE_TYPES), F.col("type"))
    )
    is_training = F.isnotnull("actual_type") & (F.col("created_at") < cutoff)
    train_df, inference_df = (
        _with_features(notes_df.filter(condition).dropDuplicates(["id"]))
        for condition in (is_training, ~is_training)
    )
    predictions_df = classify(
        train_df,
        inference_df,
        NaiveBayes(smoothing=0.01),
        "actual_type",
        NOTE_TYPES,
        fallback="PRO",
    )
    return predictions_df.select(
        "id", "actual_type", F.col("predicted").alias("predicted_type")
    )
