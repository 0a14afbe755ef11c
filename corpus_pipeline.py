"""Build training sequences from raw documents: filter toxic text, deduplicate, decontaminate, mask PII and pack.

Every stage takes the session, the output of the previous stage, and the table directory. All stages
except the last preserve the input columns, whatever their names. All stages process full texts of
any length without truncation, and return no rows for empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundarium.llm.decontamination import drop_contaminated
from fundarium.llm.jobs import PACKING_TOKENIZER, read_table, train_toxicity_model
from fundarium.llm.near_duplicates import drop_near_duplicates
from fundarium.llm.packing import assemble_sequences, pack_documents
from fundarium.llm.pii import mask_pii
from fundarium.llm.tokenizing import tokenizer_path
from fundarium.llm.toxicity import drop_toxic
from fundarium.operators.partitioning import repartition_scan
from fundarium.session import build_session
from fundarium.sources.scratch import Scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents in ``sf_dir``, and drop documents scoring 0.7 or more.

    Each row is scored independently, including duplicates and rows with a null id. Null text is treated as empty.
    """
    return drop_toxic(
        repartition_scan(docs),
        train_toxicity_model(read_table(spark, sf_dir, "documents"), sf_dir),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8.

    Rows with a null id or no words are not clustered. Duplicate rows with a non-null id are reduced to one.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of the words specific to a benchmark item, in any order.

    Each row is checked independently, including duplicates and rows with a null id. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_private_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with type placeholders, and recompute ``n_chars`` if that column exists.

    No rows are dropped. Null text stays null and has a null length.
    """
    masked_df = mask_pii(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1024 tokens, one per row.

    Every row is packed, including duplicates and rows with a null id. Null or empty text yields only the end token.
    """
    return assemble_sequences(pack_documents(docs, tokenizer_path(PACKING_TOKENIZER)))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", mask_private_details),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, and return the training sequences.

    Intermediate results are written as Parquet to the shared checkpoint directory, so losing an
    executor recomputes at most part of one stage. The checkpoints are deleted on exit, by which
    time the last stage has materialized its tokens.
    """
    *filter_stages, (_, pack_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return pack_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--tables",
        required=True,
        metavar="DIR",
        help="folder of documents, labels and benchmark",
    )
    parser.add_argument(
        "--out",
        required=True,
        metavar="DIR",
        help="new folder for the sequences, as Parquet",
    )
    options = parser.parse_args(argv)
    run(build_session(), options.tables).write.parquet(options.out)


if __name__ == "__main__":
    main()
