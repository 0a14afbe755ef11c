"""Exact cosine nearest-neighbour search, implemented as a block matrix join over int8-quantized vectors.

Queries are split into size-limited blocks that are broadcast one at a time, so candidates are not
reshuffled per block. Each task compares the block with its own candidates, one *tile* at a time. Dot
products of the int8 codes give a lower and an upper bound on each cosine similarity. Only pairs whose
upper bound reaches the current k-th best score are rescored in double precision and pushed onto the
task's per-query heap. The per-task results are then merged. The bounds always hold, so pruning never
drops a true neighbour.

With many tasks, emitting k rows per task and query is still expensive. Candidates are therefore scanned
in *waves* of increasing size, and tasks emit only pairs that beat the top k of earlier waves. This
yields a small multiple of k rows per query and wave.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundarium.llm.columns import broadcast_model
from fundarium.operators.numbering import with_preceding_sum
from fundarium.sources.scratch import Scratch

_QUANTIZATION_LEVELS = 127
# Maximum candidates and dot products per tile, and the tolerance for rounding error in the bounds.
_TILE_CANDIDATES = 1 << 12
_TILE_CELLS = 1 << 20
_SCORE_TOLERANCE = 1e-5
# Approximate memory cost of a query's heap, in vector elements. Used as the minimum size of a query.
_HEAP_VALUES = 64
_WAVE_GROWTH_FACTOR = 16
_ROWS_PER_BATCH = 10_000

# Heap entries are (cosine, -id), so the worst match is at the root. Any candidate beats this sentinel.
_NO_THRESHOLD = (-2.0, 0)

_PAIRS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_RANKED_SCHEMA = _PAIRS_SCHEMA.insert(1, pa.field("rank", pa.int32()))
_RANKED_DDL = "query_id long, rank int, vec_id long, score double"


class _QuantizedBlock:
    """Int8-quantized vectors of equal dimension. Each unit vector is within ``errors`` of ``codes * steps``."""

    def __init__(self, rows: pa.Table | pa.RecordBatch):
        self.ids = rows["id"].to_numpy()
        raw_vectors = (
            pc.list_flatten(rows["vector"])
            .to_numpy()
            .astype(np.float64)
            .reshape(len(self.ids), -1)
        )
        # Scaling by a power of two leaves the cosine unchanged and avoids overflow or underflow when squaring.
        self.vectors = np.ldexp(
            raw_vectors, -np.frexp(np.abs(raw_vectors).max(axis=1))[1][:, None]
        )
        self.norms = np.sqrt((self.vectors * self.vectors).sum(axis=1))

        unit_vectors = self.vectors / self.norms[:, None]
        self.steps = (np.abs(unit_vectors).max(axis=1) / _QUANTIZATION_LEVELS).astype(
            np.float32
        )
        self.codes = np.rint(unit_vectors / self.steps[:, None]).astype(np.int8)
        self.errors = np.linalg.norm(
            unit_vectors - self.codes * self.steps[:, None], axis=1
        ).astype(np.float32)


def _group_by_dimension(rows: pa.Table | pa.RecordBatch) -> dict[int, _QuantizedBlock]:
    dims = pc.unique(rows["width"]).to_pylist()
    return {
        dim: _QuantizedBlock(rows.filter(pc.equal(rows["width"], dim))) for dim in dims
    }


def _compute_cosine_bounds(
    queries: _QuantizedBlock, candidates: _QuantizedBlock
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each tile's first query index and the lower and upper cosine bounds of its pairs."""
    # Integer matrix multiplication is slow in NumPy, so use a float type that represents every sum exactly.
    dtype = (
        np.float32
        if queries.codes.shape[1] * _QUANTIZATION_LEVELS**2 < 1 << 24
        else np.float64
    )
    candidate_codes = candidates.codes.astype(dtype).T
    tile_height = _TILE_CELLS // len(candidates.ids)
    for start in range(0, len(queries.ids), tile_height):
        rows = slice(start, start + tile_height)
        estimates = (
            queries.codes[rows].astype(dtype)
            @ candidate_codes
            * candidates.steps
            * queries.steps[rows, None]
        )
        estimates[queries.ids[rows, None] == candidates.ids] = -np.inf
        errors = queries.errors[rows, None]
        margins = errors + _SCORE_TOLERANCE + (1 + errors) * candidates.errors
        yield start, estimates - margins, estimates + margins


class _TopKHeaps:
    """Per-query heaps of a task's top k candidates that beat the query's threshold from earlier waves."""

    def __init__(
        self, queries: _QuantizedBlock, thresholds: dict[int, tuple[float, int]], k: int
    ):
        self._queries, self._k = queries, k
        self._bars = [
            thresholds.get(query_id, _NO_THRESHOLD) for query_id in queries.ids.tolist()
        ]
        self._heaps = [[threshold] * k for threshold in self._bars]
        self._floors = np.array([score for score, _ in self._bars])

    def scan(self, candidates: _QuantizedBlock) -> None:
        for start, lower_bounds, upper_bounds in _compute_cosine_bounds(
            self._queries, candidates
        ):
            is_eligible = (
                upper_bounds >= self._floors[start : start + len(upper_bounds), None]
            )
            for row in np.flatnonzero(is_eligible.any(axis=1)).tolist():
                shortlist = np.flatnonzero(is_eligible[row])
                if len(shortlist) > self._k:
                    kth_lower_bound = np.partition(
                        lower_bounds[row, shortlist], -self._k
                    )[-self._k]
                    shortlist = shortlist[
                        upper_bounds[row, shortlist] >= kth_lower_bound
                    ]
                self._recompute(start + row, candidates, shortlist)

    def _recompute(
        self, query_idx: int, candidates: _QuantizedBlock, shortlist: np.ndarray
    ) -> None:
        dot_products = (
            candidates.vectors[shortlist] * self._queries.vectors[query_idx]
        ).sum(axis=1)
        scores = dot_products / (
            candidates.norms[shortlist] * self._queries.norms[query_idx]
        )
        ids = candidates.ids[shortlist]
        top_k = np.lexsort((ids, -scores))[: self._k]
        heap = self._heaps[query_idx]
        for score, vec_id in zip(scores[top_k].tolist(), ids[top_k].tolist()):
            heapq.heappushpop(heap, (score, -vec_id))
        self._floors[query_idx] = heap[0][0]

    def pairs(self) -> Iterator[tuple[int, int, float]]:
        for query_id, threshold, heap in zip(
            self._queries.ids.tolist(), self._bars, self._heaps
        ):
            yield from (
                (query_id, -neg_id, score)
                for score, neg_id in heap
                if (score, neg_id) > threshold
            )


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, pa.struct(schema)))


def _scan_candidates(
    candidates: DataFrame, query_broadcast: Broadcast, k: int
) -> DataFrame:
    """Return each partition's top k pairs for the broadcast queries and thresholds."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, thresholds = query_broadcast.value
        heaps_by_dim = {
            dim: _TopKHeaps(block, thresholds, k) for dim, block in queries.items()
        }
        for batch in batches:
            for start in range(0, batch.num_rows, _TILE_CANDIDATES):
                for dim, block in _group_by_dimension(
                    batch.slice(start, _TILE_CANDIDATES)
                ).items():
                    if dim in heaps_by_dim:
                        heaps_by_dim[dim].scan(block)
        yield from _to_record_batches(
            chain.from_iterable(heaps.pairs() for heaps in heaps_by_dim.values()),
            _PAIRS_SCHEMA,
        )

    return candidates.mapInArrow(
        scan_partition, "query_id long, vec_id long, score double"
    )


def _merge_top_k(pairs: DataFrame, k: int) -> DataFrame:
    """Select and rank the top k pairs per query using a bounded heap."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        top_k_lists = (
            heapq.nsmallest(k, group, lambda row: (-row[2], row[1]))
            for _, group in groupby(rows, itemgetter(0))
        )
        ranked = (
            (query_id, rank, *rest)
            for top_k in top_k_lists
            for rank, (query_id, *rest) in enumerate(top_k, 1)
        )
        yield from _to_record_batches(ranked, _RANKED_SCHEMA)

    return (
        pairs.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge_partition, _RANKED_DDL)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep finite, non-zero vectors with a non-null id, deduplicated by id and dimension (``width``)."""
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    valid_df = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    grouped = valid_df.groupBy(
        F.col("vec_id").cast("long").alias("id"), F.size(vector).alias("width")
    )
    return grouped.agg(F.min(vector).alias("vector"))


def _iter_query_blocks(
    queries: DataFrame, block_values: int, scratch: Scratch
) -> Iterator[pa.Table]:
    """Collect the queries to the driver one block at a time.

    Blocks are assigned by cumulative size, so each exceeds ``block_values`` by less than one vector.
    """
    query_size = F.greatest("width", F.lit(_HEAP_VALUES))
    offsets_df = with_preceding_sum(
        _filter_valid_vectors(queries), ["width", "id"], query_size, "before", scratch
    )
    blocks_df = scratch.keep(
        offsets_df.withColumn("block", F.expr(f"before div {block_values}")), by="block"
    )
    for block_id in range(1 + (blocks_df.agg(F.max("block")).first()[0] or 0)):
        yield blocks_df.filter(F.col("block") == block_id).toArrow()


def _split_into_waves(
    candidates: DataFrame, first_wave_values: int, scratch: Scratch
) -> list[DataFrame]:
    """Partition the candidates by id hash into waves of geometrically increasing size."""
    size_ratio = (
        candidates.agg(F.sum(F.array_size("embedding"))).first()[0] or 0
    ) / first_wave_values
    last_wave = math.ceil(math.log(max(size_ratio, 1), _WAVE_GROWTH_FACTOR))
    scaled_hash = F.greatest(
        (F.xxhash64("id") / 2.0**64 + 0.5) * size_ratio, F.lit(1.0)
    )
    wave = F.least(
        F.ceil(F.log(float(_WAVE_GROWTH_FACTOR), scaled_hash)), F.lit(last_wave)
    )
    waves_df = scratch.keep(
        _filter_valid_vectors(candidates).withColumn("wave", wave), by="wave"
    )
    return [
        waves_df.filter(F.col("wave") == wave_id) for wave_id in range(last_wave + 1)
    ]


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    block_values: int = 1 << 22,
    first_wave_values: int = 1 << 26,
) -> DataFrame:
    """Find the ``k`` nearest ``candidates`` for each query. Both inputs have columns (vec_id, embedding).

    ``block_values`` is the number of vector elements per query block, at nine bytes each when
    broadcast. ``first_wave_values`` is the approximate number in the first wave of candidates.
    Neither affects the result. Candidates are shuffled once, for deduplication, regardless of the
    number of blocks.

    Returns query_id, rank (1-based), vec_id and the cosine similarity as ``score``. Ties are broken
    by lowest id. A query never matches its own id, and gets fewer than ``k`` rows if there are not
    enough candidates.

    Rows with a null id are dropped, as are vectors that are null, empty or zero, or that contain a
    null or non-finite value. Only vectors of equal dimension are compared. Within a dimension,
    duplicate ids are resolved by keeping the vector that sorts first. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    spark = queries.sparkSession
    result_scratch = Scratch(queries.sparkSession)
    result_paths = []
    read_ranked = spark.read.schema(_RANKED_DDL).parquet
    with Scratch(spark) as scratch:
        waves = _split_into_waves(candidates, first_wave_values, scratch)
        for block in map(
            _group_by_dimension, _iter_query_blocks(queries, block_values, scratch)
        ):
            top_k_df = None
            for wave in waves:
                kth_rows = (
                    []
                    if top_k_df is None
                    else top_k_df.filter(F.col("rank") == k).collect()
                )
                query_broadcast = broadcast_model(
                    wave,
                    (
                        block,
                        {row.query_id: (row.score, -row.vec_id) for row in kth_rows},
                    ),
                )
                pairs = _scan_candidates(wave, query_broadcast, k)
                merged_df = _merge_top_k(
                    pairs if top_k_df is None else pairs.union(top_k_df.drop("rank")), k
                )
                path = (result_scratch if wave is waves[-1] else scratch).write(
                    merged_df
                )
                query_broadcast.destroy()
                top_k_df = read_ranked(path)
            result_paths.append(path)
    return read_ranked(*result_paths)
