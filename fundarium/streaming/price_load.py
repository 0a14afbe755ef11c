"""Streaming ingestion of price sheets. Each micro-batch is a separate, restartable load.

Micro-batches avoid scanning the price table. Each takes the maximum ID from the previous batch and looks up
its (company, date) keys in two key tables, reading only the months present in the batch. The maximum ID and
stored keys are initialized from the price table, and refreshed if another writer has modified that table.
"""

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fundarium.operators.dedup import drop_null_keys
from fundarium.plans.loading.audit import AUDIT_LOG, AUDIT_TABLE
from fundarium.plans.loading.jobs import select_with_natural_key
from fundarium.plans.loading.load import Load, read_all_inserted_rows
from fundarium.plans.loading.verdicts import violates_constraint
from fundarium.schema import COMPANY_DATE_KEY, STOCK_PRICES
from fundarium.session import run_concurrently
from fundarium.sources.deliveries import Delivery, filter_rows_for_table
from fundarium.sources.store import TableStore, get_load_partition
from fundarium.sources.warehouse import Warehouse, create_working_copy
from fundarium.streaming.landing import replay
from fundarium.streaming.monthly_table import (
    MonthPartitionedTable,
    collect_distinct_months,
)

_PRICES_TABLE = STOCK_PRICES.name
_KEY_SCHEMA = "company_id bigint, price_date date"


def _get_max_id(prices: DataFrame, default: int) -> int:
    return prices.select(F.coalesce(F.max("id"), F.lit(default))).first()[0]


def keep_loading_prices(
    sheet_rows: DataFrame,
    warehouse: Warehouse,
    audit: TableStore,
    name: str = "price-stream",
) -> DataStreamWriter:
    """Build a stream writer that loads the price rows in ``sheet_rows``, which must arrive in ``row_id`` order.

    Every row after the first for a company and date is a duplicate, regardless of how late it arrives
    and even if the first row violated a constraint. Give each stream its own ``audit`` directory, and
    use a new ``name`` with every new checkpoint.
    """
    spark = warehouse.spark
    stored_keys = MonthPartitionedTable(
        audit, "stored_price_keys", "price_date", _KEY_SCHEMA
    )
    first_seen_keys = MonthPartitionedTable(
        audit, "first_price_rows", "price_date", f"{_KEY_SCHEMA}, row_id bigint"
    )

    def read_key_history(candidates_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        months = collect_distinct_months(candidates_df, "price_date")
        return stored_keys.read(months), first_seen_keys.read(months)

    def restore_state(batch_id: int) -> int:
        """Return the maximum stored ID, rebuilding ``stored_keys`` if the saved state is missing or stale."""
        previous_state = json.loads(
            audit.note(AUDIT_TABLE, get_load_partition(f"{name}-{batch_id - 1}"))
            or "{}"
        )
        if previous_state.get("table") == warehouse.state_of(_PRICES_TABLE):
            return previous_state["highest_id"]
        prices = warehouse.or_empty(_PRICES_TABLE)
        stored_keys.replace(
            drop_null_keys(prices, COMPANY_DATE_KEY).select(COMPANY_DATE_KEY).distinct()
        )
        return _get_max_id(prices, 0)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        load = Load(warehouse, audit, f"{name}-{batch_id}")
        delivery = Delivery(filter_rows_for_table(batch_df, _PRICES_TABLE))
        max_id = restore_state(batch_id)
        load.judge(STOCK_PRICES, delivery, read_key_history)
        load.insert(
            STOCK_PRICES, stored_ids=spark.range(max_id, max_id + 1, numPartitions=1)
        )

        first_seen_df = load.ledger(STOCK_PRICES, ["inserted", "failed"]).filter(
            F.isnull("reason") | violates_constraint()
        )
        max_id, *_ = run_concurrently(
            spark,
            lambda: _get_max_id(
                warehouse.rows_of_load(_PRICES_TABLE, load.load_id), max_id
            ),
            lambda: first_seen_keys.append(
                first_seen_df.select(*COMPANY_DATE_KEY, "row_id")
            ),
            lambda: load.account(STOCK_PRICES, delivery),
        )
        entries = load.entries([STOCK_PRICES])
        partition = get_load_partition(load.load_id)
        state_json = json.dumps(
            {"highest_id": max_id, "table": warehouse.state_of(_PRICES_TABLE)}
        )
        audit.publish(
            audit.stage(AUDIT_TABLE, entries, partition, note=state_json),
            audit.stage(AUDIT_LOG, entries, partition),
        )

    return sheet_rows.writeStream.foreachBatch(load_batch)


def stream_price_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Replay the delivered price sheets through the stream and return the inserted rows."""
    warehouse = create_working_copy(spark, data_dir, out_dir)
    audit = TableStore(spark, f"{warehouse.root}/audit")
    price_sheet_rows = warehouse["sheet_rows"].filter(
        F.col("table_name") == _PRICES_TABLE
    )
    build_writer = partial(keep_loading_prices, warehouse=warehouse, audit=audit)
    replay(
        price_sheet_rows,
        "row_id",
        build_writer,
        f"{warehouse.root}/checkpoint",
        deliveries,
    )
    return select_with_natural_key(
        read_all_inserted_rows(audit, STOCK_PRICES), STOCK_PRICES
    )
