"""Helpers for wrapping batched NumPy text functions as Arrow UDFs and broadcasting their models."""

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fundarium.llm.texts import SLICE_BYTES, iter_text_batches

# Takes a batch of texts and returns one array per output field, with one value per text.
BatchFunction = Callable[[list[str]], Sequence[np.ndarray | pa.Array]]


class _PickleByValue:
    """Wrapper that serializes a value with cloudpickle, including its class definition, and unpickles as that value."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(df: DataFrame, model: object) -> Broadcast:
    """Broadcast a bounded-size ``model`` using the session of ``df``. Executors do not need its class installed."""
    return df.sparkSession.sparkContext.broadcast(_PickleByValue(model))


def apply_text_udf(
    text: Column,
    init_fn: Callable[[], BatchFunction],
    fields_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute a struct of ``fields_ddl`` for each full text, treating null as empty. ``init_fn`` runs once per task."""
    schema = DataType.fromDDL(f"struct<{fields_ddl}>")
    arrow_fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = init_fn()
        for batch in batches:
            for texts in iter_text_batches(batch, slice_bytes):
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(batch_fn(texts), arrow_fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    return F.arrow_udf(process_batches, schema)(text.cast("string"))
