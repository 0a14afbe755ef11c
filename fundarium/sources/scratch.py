"""Scratch storage for intermediate results, in the shared checkpoint directory so they survive executor loss."""

import atexit
import shutil
import tempfile
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fundarium.sources.filesystem import FileSystem

# Small row groups let downstream stages read with more tasks than were used to write the files.
_PARQUET_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``.

    Local sessions fall back to a temporary directory; on a cluster, a checkpoint directory must be configured.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fundarium-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid4().hex}"


class Scratch:
    """A temporary directory for one job's intermediate tables.

    When used as a context manager, the directory is deleted on exit. Data that the job's result still
    depends on belongs in a separate instance, used without ``with``, which lasts until the application ends.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.folder = new_scratch_path(spark, "scratch")
        self._files = FileSystem(spark, self.folder)
        self._files.create_temporary(self.folder)

    def keep(self, df: DataFrame, by: str | None = None) -> DataFrame:
        """Materialize ``df`` as Parquet to avoid recomputation, truncate lineage and give the planner its size.

        If ``by`` is set, the output is partitioned by that column to allow partition pruning.
        """
        return self._spark.read.schema(df.schema).parquet(self.write(df, by))

    def write(self, df: DataFrame, by: str | None = None) -> str:
        """Write ``df`` to a new subdirectory and return its path."""
        path = f"{self.folder}/{uuid4().hex}"
        df.write.options(**_PARQUET_OPTIONS).parquet(path, partitionBy=by)
        return path

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self._files.remove_own(self.folder)
