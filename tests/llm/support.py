"""Helpers for building small text DataFrames."""

import random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score label key length start rank block count node root group kept item excerpt words seeds spans token host "
    "path name verdict part turns id vector width n form cuts digest sketch tree level first last leaf proof row copy"
).split()


def table(spark, ddl, rows):
    """Create a DataFrame from ``rows``, adding a dummy column for each conflicting name not in the schema."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMNS
            if name not in schema.names
        }
    )


def make_documents_df(spark, rows):
    return table(spark, "doc_id long, text string", rows)


def words(count, seed, vocabulary=100_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def make_random_texts(fragments, count, max_fragments, seed=1):
    """Generate texts from random ``fragments`` to exercise a pattern's edge cases."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(max_fragments)))
        for _ in range(count)
    ]


def assert_native_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in (
            "Python",
            "Arrow",
            "Pandas",
            "ExistingRDD",
            "Cartesian",
            "NestedLoop",
        )
    )
