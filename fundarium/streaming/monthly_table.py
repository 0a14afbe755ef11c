"""Parquet tables partitioned by month, so that a micro-batch reads and writes only the affected partitions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundarium.sources.store import StagedBatch, TableStore


def _month_key(date_col: Column | str) -> Column:
    return F.year(date_col) * 100 + F.month(date_col)


def collect_distinct_months(rows: DataFrame, date_col: str) -> list[int]:
    """Collect the distinct month keys (e.g. 202403) of a date column. The result size is bounded by the calendar."""
    return [
        month
        for (month,) in rows.select(_month_key(date_col)).dropna().distinct().collect()
    ]


class MonthPartitionedTable:
    """A table in a store with the schema ``ddl``, partitioned by the month of ``date_col``."""

    def __init__(self, store: TableStore, name: str, date_col: str, ddl: str):
        self.store = store
        self.name = name
        self._day = date_col
        self._ddl = ddl

    def read(self, months: Iterable[int] | None = None) -> DataFrame:
        """Read the given months, or the whole table by default. The result is empty before the first write."""
        partitions = (
            [None] if months is None else [f"month={month}" for month in months]
        )
        return self.store.read_parts(self.name, partitions, self._ddl)

    def _by_month(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("month", _month_key(self._day)).hint(
            "rebalance", "month"
        )

    def append(self, rows: DataFrame) -> None:
        self.store.append(self.name, self._by_month(rows), by="month")

    def replace(self, rows: DataFrame) -> None:
        self.store.replace(self.name, self._by_month(rows), by="month")

    def replace_months(self, rows: DataFrame) -> None:
        """Overwrite only the month partitions present in ``rows`` (dynamic partition overwrite)."""
        staging_dir = self.store.stage(
            self.name, self._by_month(rows), by="month"
        ).folder
        partition_paths = self.store.files.paths(f"{staging_dir}/month=*")
        self.store.publish(
            *(
                StagedBatch(self.name, path, path.rpartition("/")[2])
                for path in partition_paths
            )
        )
        self.store.files.remove_own(staging_dir)
