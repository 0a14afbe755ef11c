"""Filtering a large table by a set of keys without shuffling the whole table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundarium.operators.joins import join_lookup, broadcast_if_few, union_all
from fundarium.sources.scratch import Scratch

_KEYS_PER_WORD = 8
_MAX_WORDS = 2_000_000


class KeyFilter:
    """Filter rows by materialized ``keys`` of a few numeric or date columns. Row key types must match ``schema``.

    A small key set is broadcast directly. For a large one, only a size-bounded Bloom filter is broadcast,
    with three bits set per key in a table of 64-bit words. Rows that pass it are shuffled and joined to
    the actual keys, so results are exact regardless of the false positive rate.
    """

    def __init__(self, keys: DataFrame, schema: StructType, scratch: Scratch):
        self.columns = keys.columns
        self._keys = broadcast_if_few(keys)
        self._words = None
        if self._keys is keys:
            self._size = min(keys.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
            # Cast to the target schema, because equal values of different types hash differently.
            typed_keys = keys.select(
                *(
                    F.col(name).try_cast(schema[name].dataType).alias(name)
                    for name in self.columns
                )
            )
            word_index, bitmask = self._place()
            self._words = scratch.keep(
                typed_keys.groupBy(word_index.alias("_word")).agg(
                    F.bit_or(bitmask).alias("_bits")
                )
            )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the key set, using a null-safe comparison."""
        return join_lookup(self._screened(df)[0], self._keys, self.columns, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the key set."""
        candidates_df, *unmatched_dfs = self._screened(df)
        return union_all(
            [
                join_lookup(candidates_df, self._keys, self.columns, "left_anti"),
                *unmatched_dfs,
            ]
        )

    def flagged(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add ``flag_column``: true if the row's key is in the key set, otherwise null. The keys must be distinct."""
        candidates_df, *unmatched_dfs = self._screened(df)
        return union_all(
            [
                join_lookup(
                    candidates_df,
                    self._keys.withColumn(flag_column, F.lit(True)),
                    self.columns,
                ),
                *unmatched_dfs,
            ]
        )

    def _place(self) -> tuple[Column, Column]:
        """Return the Bloom filter word index and bitmask for a row's key."""
        hash_expr = f"xxhash64({', '.join(self.columns)})"
        bitmask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        return F.expr(f"pmod(shiftright({hash_expr}, 18), {self._size})"), F.expr(
            bitmask_expr
        )

    def _screened(self, df: DataFrame) -> list[DataFrame]:
        """Return the possible matches, followed by the definite non-matches if a Bloom filter is in use."""
        if self._words is None:
            return [df]
        word_index, bitmask = self._place()
        probed_df = df.join(
            F.broadcast(self._words), word_index == F.col("_word"), "left"
        )
        might_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
        return [
            probed_df.filter(condition).drop("_word", "_bits")
            for condition in (might_match, ~might_match)
        ]
