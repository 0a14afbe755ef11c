"""Helpers for streaming Parquet files from a landing directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fundarium.session import parallel_map
from fundarium.sources.filesystem import FileSystem
from fundarium.sources.scratch import Scratch

_MAX_BIGINT = 2**63 - 1

# State store defaults, applied unless the session overrides them. These streams have no watermark,
# so state grows with the history and is kept on disk in RocksDB.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_landing_stream(
    spark: SparkSession, landing_dir: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` recursively. Names starting with '_' are skipped as incomplete."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(landing_dir)
    )


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> None:
    """Resume a stream from its checkpoint, process all available data, and stop.

    The number of state partitions is permanently fixed by ``spark.sql.shuffle.partitions`` on the first run.
    """
    defaults = {
        name: value
        for name, value in _STATE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in defaults.items():
        spark.conf.set(name, value)
    try:
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for name in defaults:
            spark.conf.unset(name)
    query.awaitTermination()


def replay(
    df: DataFrame,
    order_col: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    checkpoint_dir: str,
    num_deliveries: int = 3,
) -> None:
    """Backfill a stream from ``df`` in deliveries of roughly equal size, ordered by the ID column ``order_col``.

    The stream stops after each delivery and restarts from its checkpoint for the next, as it would in
    scheduled runs. The deliveries land in a scratch directory that is removed afterwards.
    """
    spark = df.sparkSession
    if FileSystem(spark, checkpoint_dir).exists(checkpoint_dir):
        raise FileExistsError(
            f"The stream at {checkpoint_dir} has already started and would see its rows twice"
        )
    with Scratch(spark) as scratch:
        landing_dir = f"{scratch.folder}/landing"
        fs = FileSystem(spark, scratch.folder)
        delivery_paths = parallel_map(
            spark, scratch.write, _split_in_order(df, order_col, num_deliveries)
        )
        for index, delivery_path in enumerate(delivery_paths):
            fs.move(delivery_path, f"{landing_dir}/{index}")
            run_available_now(
                spark,
                build_writer(read_landing_stream(spark, landing_dir, df.schema)),
                checkpoint_dir,
            )


def _split_in_order(df: DataFrame, order_col: str, num_splits: int) -> list[DataFrame]:
    quantiles = df.approxQuantile(
        order_col, [index / num_splits for index in range(num_splits)], 0.01
    )
    splits = []
    for upper_bound in sorted(
        {min(int(quantile), _MAX_BIGINT) for quantile in quantiles[1:]}
    ):
        splits.append(df.filter(F.col(order_col) <= upper_bound))
        df = df.filter(F.col(order_col) > upper_bound)
    return [*splits, df]
