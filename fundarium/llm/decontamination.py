"""Detect benchmark contamination in documents with greedy string tiling, even if the text is reordered.

A *seed* is an n-gram of ``min_match`` words, and every tile consists of seeds common to both texts. The
corpus is scanned once, and each document is reduced to an *excerpt*: the words covered by seeds that
pass a Bloom filter built from the benchmark. Excerpts are joined to items on seed, and pairs that
share enough seeds are tiled. None of these prefilters can drop a pair that tiling would accept.

Many benchmarks wrap every item in the same instructions. Such a *template* is no evidence of a leak,
so coverage is measured on an item's non-template (``own``) words, and template seeds are never join keys.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundarium.llm.columns import BatchFunction, apply_text_udf, broadcast_model
from fundarium.llm.texts import (
    WordHasher,
    HashedWords,
    to_long_list_array,
    hash_base_powers,
    prefix_hashes,
    mix64,
)
from fundarium.llm.tiling import greedy_tiles
from fundarium.operators.joins import join_lookup, broadcast_if_few, union_all
from fundarium.sources.scratch import Scratch

# A seed's low bits select a 64-bit filter cell; the 6-bit fields at these shifts select four bits within it.
_BLOOM_BIT_SHIFTS = (40, 46, 52, 58)
# Caps the filter at 32 MB. Beyond roughly ten million seeds, false positives lengthen excerpts but do not change results.
_MAX_BLOOM_CELLS = 1 << 22

_TILE_TYPE = pa.struct(dict.fromkeys(("item_start", "doc_start", "length"), pa.int64()))
_TILING_TYPE = pa.struct({"covered": pa.int64(), "tiles": pa.list_(_TILE_TYPE)})


class _RollingHasher:
    """Hash word spans of any length in constant time each, producing the same values as ``HashedWords.grams``."""

    def __init__(self, words: HashedWords):
        powers, self._falling = hash_base_powers(len(words.hashes) + 1)
        self._sums = prefix_hashes(words.hashes, powers)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._falling[starts])


def _make_item_reader(min_match: int) -> BatchFunction:
    hasher = WordHasher.alphanumeric()

    def hash_batch(texts: list[str]) -> tuple[np.ndarray | pa.Array, ...]:
        words = hasher.read(texts)
        seeds, seed_starts = words.grams(range(min_match))
        item_hashes = _RollingHasher(words)(words.bounds[:-1], words.bounds[1:]).view(
            np.int64
        )
        return (
            item_hashes,
            to_long_list_array(words.hashes, words.bounds),
            to_long_list_array(seeds, np.searchsorted(seed_starts, words.bounds)),
        )

    return hash_batch


def _deduplicate_benchmark(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Return one row per distinct word sequence, keyed by its hash in ``item``."""
    schema = "item: long, words: array<long>, seeds: array<long>"
    items = benchmark.select(
        "item_id",
        apply_text_udf(
            F.col("text"), partial(_make_item_reader, min_match), schema
        ).alias("read"),
    )
    return (
        items.select("item_id", "read.*")
        .groupBy("item")
        .agg(
            F.min("item_id").alias("item_id"),
            F.first("words").alias("item_words"),
            F.first("seeds").alias("seeds"),
        )
    )


def _prepare_items(
    distinct_items: DataFrame, min_match: int, threshold: float, template_items: int
) -> DataFrame:
    """Add each item's non-template word positions (``own``), how many must match (``needed``), and its ``own_seeds``.

    An item with fewer than ``min_match`` non-template words must match in full, so its hash is its only seed.
    """
    seeds = distinct_items.select(
        "item", F.posexplode("seeds").alias("position", "seed")
    )
    template_seeds = (
        seeds.groupBy("seed")
        .agg(F.count_distinct("item").alias("items"))
        .filter(F.col("items") > template_items)
    )
    item_templates = (
        join_lookup(seeds, template_seeds, ["seed"], "left_semi")
        .groupBy("item")
        .agg(
            F.collect_set("seed").alias("template_seeds"),
            F.flatten(
                F.collect_list(
                    F.sequence("position", F.col("position") + min_match - 1)
                )
            ).alias("template_words"),
        )
    )

    def exclude_template(values: Column, template_column: str) -> Column:
        return F.array_except(values, F.coalesce(template_column, F.array()))

    word_count = F.size("item_words")
    positions = F.sequence(F.lit(0), word_count - 1)
    items = distinct_items.filter(word_count > 0).join(item_templates, "item", "left")
    items = items.withColumn("own", exclude_template(positions, "template_words"))
    allows_partial_match = F.size("own") >= min_match
    return items.select(
        *distinct_items.columns,
        F.when(allows_partial_match, F.col("own")).otherwise(positions).alias("own"),
        F.when(allows_partial_match, exclude_template(F.col("seeds"), "template_seeds"))
        .otherwise(F.array("item"))
        .alias("own_seeds"),
        F.when(
            allows_partial_match,
            F.greatest(F.ceil(F.size("own") * threshold - 1e-9), F.lit(1)),
        )
        .otherwise(word_count)
        .alias("needed"),
        F.when(allows_partial_match, min_match)
        .otherwise(word_count)
        .alias("seed_words"),
    )


def _build_seed_index(items: DataFrame) -> DataFrame:
    """Index items by non-template seed, with an upper bound on the words that the seed's occurrences can ``cover``."""
    own_seeds = items.select(
        "item", "needed", "seed_words", F.explode("own_seeds").alias("seed")
    )
    occurrences = (
        items.select("item", F.explode("seeds").alias("seed"))
        .groupBy("item", "seed")
        .count()
    )
    seed_counts = own_seeds.join(occurrences, ["item", "seed"], "left")
    return seed_counts.selectExpr(
        "seed", "item", "needed", "seed_words * coalesce(count, 1) AS cover"
    )


def _build_bloom_filter(items: DataFrame, column: str) -> np.ndarray:
    seeds = items.select(F.explode(column).alias("seed"))
    cells = np.zeros(min(1 << seeds.count().bit_length(), _MAX_BLOOM_CELLS), np.int64)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_BIT_SHIFTS
    )
    cell_masks = (
        seeds.groupBy(F.col("seed").bitwiseAND(len(cells) - 1))
        .agg(F.bit_or(F.expr(mask_expr)))
        .toArrow()
    )
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return cells.view(np.uint64)


def _probe_bloom_filter(
    cells: np.ndarray, seeds: np.ndarray, seed_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``seeds`` that pass the Bloom filter, and their start positions."""
    masks = reduce(
        np.bitwise_or, (1 << ((seeds >> shift) & 63) for shift in _BLOOM_BIT_SHIFTS)
    )
    is_hit = cells[seeds.view(np.int64) & (len(cells) - 1)] & masks == masks
    return seeds[is_hit], seed_starts[is_hit]


def _find_candidate_item_spans(
    words: HashedWords, hit_starts: np.ndarray, lengths: Sequence[int], min_match: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of the ``lengths``, yield the hashes and start positions of spans that could match a full item.

    A span longer than a seed qualifies only if all of its seeds passed the Bloom filter.
    """
    span_hasher = _RollingHasher(words) if max(lengths, default=0) > min_match else None
    for length in lengths:
        if length < min_match:
            yield words.grams(range(length))
        else:
            last_seed_starts = hit_starts[length - min_match :]
            starts = hit_starts[: len(last_seed_starts)]
            starts = starts[last_seed_starts - starts == length - min_match]
            yield span_hasher(starts, starts + length), starts


def _make_excerpt_reader(
    filters: Broadcast, lengths: Sequence[int], min_match: int, min_words: int
) -> BatchFunction:
    hasher, (all_seeds_filter, own_seeds_filter) = (
        WordHasher.alphanumeric(),
        filters.value,
    )

    def extract_batch(texts: list[str]) -> tuple[pa.Array, ...]:
        words = hasher.read(texts)
        hit_seeds, hit_starts = _probe_bloom_filter(
            all_seeds_filter, *words.grams(range(min_match))
        )
        own_hits = [_probe_bloom_filter(own_seeds_filter, hit_seeds, hit_starts)]
        hit_positions = [hit_starts[:, None] + np.arange(min_match)]
        for length, spans in zip(
            lengths, _find_candidate_item_spans(words, hit_starts, lengths, min_match)
        ):
            own_hits.append(_probe_bloom_filter(own_seeds_filter, *spans))
            if min_words <= length < min_match:
                hit_positions.append(own_hits[-1][1][:, None] + np.arange(length))

        seeds, seed_starts = map(np.concatenate, zip(*own_hits))
        seed_offsets = np.searchsorted(np.sort(seed_starts), words.bounds)
        covered_positions = np.unique(np.concatenate(hit_positions, axis=None))
        doc_indices = np.searchsorted(words.bounds, covered_positions, side="right") - 1
        is_candidate = np.diff(seed_offsets)[doc_indices] > 0
        covered_positions = covered_positions[is_candidate]
        doc_indices = doc_indices[is_candidate]
        excerpt_offsets = np.searchsorted(covered_positions, words.bounds)
        return (
            to_long_list_array(
                seeds[np.argsort(seed_starts, kind="stable")], seed_offsets
            ),
            to_long_list_array(words.hashes[covered_positions], excerpt_offsets),
            to_long_list_array(
                covered_positions - words.bounds[doc_indices], excerpt_offsets
            ),
        )

    return extract_batch


def _extract_excerpts(
    documents: DataFrame, items: DataFrame, min_match: int, min_words: int
) -> DataFrame:
    """Return each document's non-template ``seeds`` that pass the Bloom filter.

    Documents with at least one also get an excerpt: ``words``, ``positions`` and the ``excerpt`` hash key.
    """
    # Safe to collect: there is at most one row per distinct item length.
    lengths = [
        length
        for (length,) in items.select("seed_words").distinct().collect()
        if length != min_match
    ]
    filters = broadcast_model(
        documents,
        (_build_bloom_filter(items, "seeds"), _build_bloom_filter(items, "own_seeds")),
    )
    reader_factory = partial(
        _make_excerpt_reader, filters, lengths, min_match, min_words
    )
    excerpt_struct = apply_text_udf(
        F.col("text"),
        reader_factory,
        "seeds: array<long>, words: array<long>, positions: array<long>",
    )
    excerpts = documents.select("doc_id", excerpt_struct.alias("read")).select(
        "doc_id", "read.*"
    )
    excerpt_key = F.when(F.size("seeds") > 0, F.xxhash64("seeds", "words", "positions"))
    return excerpts.withColumn("seeds", F.array_distinct("seeds")).withColumn(
        "excerpt", excerpt_key
    )


def _tiled(pairs: DataFrame) -> DataFrame:
    """Compute the ``tiles`` of each pair and the number of non-template item words ``covered`` by them."""

    def tile_pair(seed_words: int, *list_scalars: pa.ListScalar) -> tuple:
        own_positions, item_words, words, positions = (
            scalar.values.to_numpy() for scalar in list_scalars
        )
        tiles = greedy_tiles(
            item_words.view(np.uint64), words.view(np.uint64), positions, seed_words
        )
        own_ranges = np.searchsorted(
            own_positions, [(start, start + length) for start, _, length in tiles]
        )
        return int(np.diff(own_ranges).sum()), tiles

    @F.arrow_udf(
        "struct<covered: long, tiles: array<struct<item_start: long, doc_start: long, length: long>>>"
    )
    def tile_batch(seed_words: pa.Array, *list_arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(tile_pair, seed_words.to_pylist(), *list_arrays)), _TILING_TYPE
        )

    tiling = tile_batch("seed_words", "own", "item_words", "words", "positions")
    tiled_pairs = pairs.withColumns({"tiling": tiling, "n_own": F.size("own")})
    return tiled_pairs.select("excerpt", "item_id", "needed", "n_own", "tiling.*")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    threshold: float = 0.5,
    template_items: int = 16,
    min_words: int = 3,
) -> DataFrame:
    """Check the full text of ``documents`` (doc_id, text) against every item of ``benchmark`` (item_id, text).

    Texts are compared as lowercase words, ignoring punctuation. A document is contaminated if tiles
    of at least ``min_match`` words cover ``threshold`` or more of an item's non-template words. A word
    is template if it is in a seed shared by more than ``template_items`` items. An item with fewer than
    ``min_match`` non-template words must match in full and in order. An item with fewer than
    ``min_words`` words is too generic to indicate a leak, so it is reported but never flags a document.

    Returns one row per document: doc_id, contaminated, n_items, n_short_items (report-only matches),
    and the item_id, coverage and tiles of the item with the highest coverage (ties go to the lowest
    id). The last three are null for a clean document.

    Null texts and texts without words never match, on either side. Items with the same word sequence
    are deduplicated. Each row of ``documents`` is evaluated on its own text, even if it is a duplicate
    or its id is null. Other columns are ignored. An empty benchmark leaves every document clean, and
    empty ``documents`` produce an empty result.
    """
    spark = documents.sparkSession
    with Scratch(spark) as scratch:
        distinct_items = scratch.keep(_deduplicate_benchmark(benchmark, min_match))
        items = scratch.keep(
            _prepare_items(distinct_items, min_match, threshold, template_items)
        )
        doc_excerpts = scratch.keep(
            _extract_excerpts(documents, items, min_match, min_words)
        )
        candidates = doc_excerpts.filter(F.col("excerpt").isNotNull())
        excerpts = candidates.drop("doc_id").dropDuplicates(["excerpt"])

        seeds = excerpts.select("excerpt", F.explode("seeds").alias("seed"))
        seeds_by_pair = seeds.join(_build_seed_index(items), "seed").groupBy(
            "excerpt", "item", "needed"
        )
        pairs = scratch.keep(
            seeds_by_pair.agg(F.sum("cover").alias("cover"))
            .filter("cover >= needed")
            .drop("needed")
        )
        is_short = F.size("item_words") < min_words
        short_matches = pairs.join(items.filter(is_short), "item", "left_semi").select(
            "excerpt"
        )
        pairs = pairs.join(items.filter(~is_short).drop("seeds"), "item").join(
            excerpts.drop("seeds"), "excerpt"
        )

        match = F.struct(
            (-F.col("covered") / F.col("n_own")).alias("order"), "item_id", "tiles"
        )
        matches = (
            scratch.keep(_tiled(pairs))
            .filter("covered >= needed")
            .select("excerpt", match.alias("match"))
        )
        match_summary = (
            union_all([matches, short_matches])
            .groupBy("excerpt")
            .agg(
                F.count("match").alias("n_items"),
                F.count_if(F.isnull("match")).alias("n_short_items"),
                F.min("match").alias("best"),
            )
        )

        candidate_results = join_lookup(
            candidates.select("doc_id", "excerpt"), match_summary, ["excerpt"]
        )
        results = union_all(
            [
                candidate_results,
                doc_excerpts.filter(F.col("excerpt").isNull()).select("doc_id"),
            ]
        ).select(
            "doc_id",
            F.col("best").isNotNull().alias("contaminated"),
            *(
                F.coalesce(name, F.lit(0)).alias(name)
                for name in ("n_items", "n_short_items")
            ),
            "best.item_id",
            (-F.col("best.order")).alias("coverage"),
            "best.tiles",
        )
        return Scratch(spark).keep(results)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, *args: float, **kwargs: float
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns.

    Extra arguments are forwarded to it. Each row is evaluated on its own text, even if ids repeat.
    """
    join_key = F.struct(
        documents["doc_id"], F.xxhash64(documents["text"]).alias("text_hash")
    )
    results = find_contamination(
        documents.select(join_key.alias("doc_id"), "text"), benchmark, *args, **kwargs
    )
    contaminated_keys = broadcast_if_few(
        results.filter("contaminated").select("doc_id")
    )
    return documents.join(
        contaminated_keys, join_key == contaminated_keys["doc_id"], "left_anti"
    )
