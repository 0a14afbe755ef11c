"""Nearest-centroid language identification on character n-gram TF-IDF vectors, with several centroids per language."""

from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from fundarium.llm.columns import BatchFunction, apply_text_udf, broadcast_model
from fundarium.llm.sampling import sample_per_label
from fundarium.llm.texts import (
    all_characters,
    sizes_to_offsets,
    to_code_points,
    to_long_list_array,
    build_lowercase_table,
    run_starts,
    iter_text_batches,
)
from fundarium.operators.joins import join_lookup
from fundarium.sources.scratch import Scratch

UNDETERMINED = "und"

_FEATURE_BITS = 16
_DIMENSIONS = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = 0x9E3779B1
_KMEANS_ITERATIONS = 10
_LENGTH_BUCKETS = 8
# Number of centroids a task converts to dense form at a time, at 256 KB each.
_CENTROIDS_PER_BLOCK = 128
# Cosine similarities within this tolerance differ only by rounding error and count as ties.
_TIE_TOLERANCE = 1e-6

_SHARD_ROWS = 250
_SHARD_BYTES = 4 << 20
_CLUSTER_SCHEMA = "label string, key long, features array<long>, sums array<float>, sizes array<long>, cosines array<float>"
_LANGUAGE_SCHEMA = "label string, features binary, weights binary, lengths array<long>, sizes array<double>, cosines array<double>"


class _SparseVector(NamedTuple):
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Model returned by ``fit_languages``.

    Each of the sorted ``languages`` has the same number of centroids, stored contiguously.
    Centroids are sparse, at six bytes per weight: the ``features`` and ``weights`` of centroid i lie
    between offsets ``bounds[i]`` and ``bounds[i + 1]``. Short texts are further from any centroid
    than long ones, so each language also stores a calibration curve: the median cosine similarity
    of its texts (``usual_cosines``) at several vector sizes (``usual_sizes``).
    """

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray
    usual_sizes: list[list[float]]
    usual_cosines: list[list[float]]

    def dense_block(self, start: int) -> np.ndarray:
        """Return the block of centroids beginning at ``start`` as a dense (features x centroids) matrix."""
        offsets = self.bounds[start : start + _CENTROIDS_PER_BLOCK + 1]
        block = np.zeros((_DIMENSIONS, len(offsets) - 1), np.float32)
        span = slice(offsets[0], offsets[-1])
        block[
            self.features[span],
            np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)),
        ] = self.weights[span]
        return block


class _Vectorizer:
    """Hashing vectorizer for n-grams of lowercased letters and word boundaries.

    A text without letters has no features. Lookup tables are built lazily to keep the instance
    small when it is serialized to executors.
    """

    _is_letter = _symbols = None

    def counts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct features, their counts, and the offsets that delimit the texts."""
        if self._symbols is None:
            self._is_letter = np.strings.isalpha(all_characters())
            self._symbols = build_lowercase_table(self._is_letter)
        code_points = to_code_points([f" {text} " for text in texts])
        sizes = np.array([len(text) + 2 for text in texts])
        symbols = self._symbols.take(code_points)
        symbols *= np.repeat(
            np.logical_or.reduceat(
                self._is_letter.take(code_points), np.cumsum(sizes) - sizes
            ),
            sizes,
        )
        text_prefixes = np.repeat(
            np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, sizes
        )

        is_letter = symbols != 0
        hashes = np.ones(len(symbols), np.uint32)
        keys = []
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            num_ngrams = len(symbols) - length + 1
            hashes = (
                hashes[:num_ngrams]
                ^ (hashes[:num_ngrams] >> 15)
                ^ symbols[length - 1 :]
            ) * _HASH_MULTIPLIER
            # An n-gram never spans words, but may include the word boundary at either end.
            within_word = (is_letter, is_letter[:-1] | is_letter[1:], is_letter[1:-1])[
                length - 1
            ]
            keys.append(
                (text_prefixes[:num_ngrams] | (hashes >> (32 - _FEATURE_BITS)))[
                    within_word
                ]
            )
        keys = np.sort(np.concatenate(keys))
        starts = run_starts(keys)
        distinct_keys = keys[starts].astype(np.int64)
        offsets = np.searchsorted(
            distinct_keys, np.arange(len(texts) + 1) << _FEATURE_BITS
        )
        return (
            distinct_keys & (_DIMENSIONS - 1),
            np.diff(starts, append=len(keys)),
            offsets,
        )

    def vectors(self, texts: list[str], idf: np.ndarray) -> list[_SparseVector]:
        """Return L2-normalized TF-IDF vectors with sublinear term frequency scaling."""
        features, counts, offsets = self.counts(texts)
        values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
        per_text = zip(
            np.split(features, offsets[1:-1]), np.split(values, offsets[1:-1])
        )
        return [
            _SparseVector(features, values / np.sqrt(values @ values))
            for features, values in per_text
        ]


def _cosine_similarities(
    vectors: list[_SparseVector], centroids: np.ndarray
) -> np.ndarray:
    return np.array(
        [values @ centroids.take(features, axis=0) for features, values in vectors]
    )


def _make_feature_extractor() -> BatchFunction:
    vectorizer = _Vectorizer()

    def extract_features(texts: list[str]) -> tuple[pa.Array]:
        features, _, offsets = vectorizer.counts(texts)
        return (to_long_list_array(features, offsets),)

    return extract_features


def _compute_idf(examples: DataFrame) -> np.ndarray:
    features = apply_text_udf(
        F.col("text"), _make_feature_extractor, "features: array<long>"
    )["features"]
    feature_counts = (
        examples.select(F.explode(features).alias("feature"))
        .groupBy("feature")
        .count()
        .toArrow()
    )
    doc_freqs = np.bincount(
        feature_counts["feature"].to_numpy(),
        feature_counts["count"].to_numpy(),
        _DIMENSIONS,
    )
    return (1 + np.log((1 + examples.count()) / (1 + doc_freqs))).astype(np.float32)


def _to_unit_columns(sums: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(sums.T / np.maximum(np.linalg.norm(sums, axis=1), 1e-9))


def _spherical_kmeans(vectors: list[_SparseVector], num_clusters: int) -> np.ndarray:
    """Return each cluster's vector sum, using the first vectors as seeds. Empty clusters are all zeros."""
    assignments = np.arange(min(num_clusters, len(vectors)))
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((num_clusters, _DIMENSIONS), np.float32)
        for (features, values), cluster in zip(vectors, assignments):
            sums[cluster][features] += values
        previous = assignments
        assignments = _cosine_similarities(vectors, _to_unit_columns(sums)).argmax(
            axis=1
        )
        if np.array_equal(previous, assignments):
            break
    return sums


def _group_into_shards(sample: DataFrame) -> GroupedData:
    """Hash-partition each language's texts into shards of bounded size."""
    required_shards = F.greatest(
        F.count("*") / _SHARD_ROWS, F.sum(F.octet_length("text")) / _SHARD_BYTES
    )
    shard_counts = sample.groupBy("label").agg(F.ceil(required_shards).alias("shards"))
    return join_lookup(sample, shard_counts, ["label"]).groupBy(
        "label", F.pmod("key", "shards")
    )


def _cluster_shard(
    shard: pa.Table, vectorizer: _Vectorizer, idf: np.ndarray, num_clusters: int
) -> pa.Table:
    """Return one row per cluster in the shard: its vectors' sum, their ``sizes``, and their ``cosines`` to that sum."""
    shard = shard.sort_by("key")
    vectors = [
        vector
        for texts in iter_text_batches(shard["text"].combine_chunks())
        for vector in vectorizer.vectors(texts, idf)
    ]
    sums = _spherical_kmeans(vectors, num_clusters)
    sizes = np.array([len(vector.features) for vector in vectors])
    cosines = _cosine_similarities(vectors, _to_unit_columns(sums))
    assignments = cosines.argmax(axis=1)
    rows = [
        {
            "label": shard["label"][0].as_py(),
            "key": shard["key"][0].as_py() + cluster,
            "features": np.flatnonzero(sums[cluster]),
            "sums": sums[cluster][sums[cluster] != 0],
            "sizes": sizes[assignments == cluster],
            "cosines": cosines[assignments == cluster, cluster],
        }
        for cluster in np.unique(assignments).tolist()
    ]
    return pa.Table.from_pylist(rows)


def _prune_centroid(centroid: np.ndarray, top_k: int) -> _SparseVector:
    """Keep a centroid's ``top_k`` largest weights and normalize them to unit length."""
    features = np.flatnonzero(centroid)
    features = features[np.argsort(-centroid[features], kind="stable")[:top_k]]
    return _SparseVector(
        features.astype(np.uint16),
        centroid[features] / max(np.linalg.norm(centroid[features]), 1e-9),
    )


def _merge_clusters(
    shard_clusters: pa.Table, num_clusters: int, weights_per_centroid: int
) -> pa.Table:
    """Recluster one language's shard clusters into final centroids, and compute its median cosine per size bucket."""
    shard_clusters = shard_clusters.sort_by("key")
    features, sums, sizes, cosines = (
        shard_clusters[name].to_numpy()
        for name in ("features", "sums", "sizes", "cosines")
    )
    centroids = _spherical_kmeans(
        list(map(_SparseVector, features, sums)), num_clusters
    )
    features, weights = zip(
        *(_prune_centroid(centroid, weights_per_centroid) for centroid in centroids)
    )

    sizes, cosines = np.concatenate(sizes), np.concatenate(cosines)
    size_buckets = np.array_split(
        np.argsort(sizes, kind="stable"), min(_LENGTH_BUCKETS, len(sizes))
    )
    return pa.table(
        {
            "label": shard_clusters["label"][:1],
            "features": [b"".join(features)],
            "weights": [b"".join(weights)],
            "lengths": [list(map(len, features))],
            "sizes": [[0.0, *(np.median(sizes[bucket]) for bucket in size_buckets)]],
            "cosines": [
                [0.0, *(float(np.median(cosines[bucket])) for bucket in size_buckets)]
            ],
        }
    )


def fit_languages(
    documents: DataFrame,
    num_clusters: int = 4,
    max_per_language: int = 3_000,
    sample_rows: int = 400_000,
    max_weights: int = 4_000_000,
) -> LanguageModel:
    """Fit ``num_clusters`` centroids per language in ``documents`` (text, lang), for any number of languages.

    The model is trained on a hash-based sample of at most ``max_per_language`` distinct, untruncated
    texts per language. Texts are clustered in shards of a few megabytes and only the resulting
    clusters are merged, so no task has to hold all of a language's texts, however long they are.

    ``sample_rows`` is split evenly across languages and ``max_weights`` across centroids, each of
    which keeps its largest weights. This bounds the model size, to 24 MB by default. Neither limit
    drops a language: each gets at least one text and one weight per centroid. Rows with a null
    language or no letters are ignored.
    """
    text = F.col("text").cast("string")
    vectorizer = _Vectorizer()
    examples = documents.select(
        text, F.col("lang").cast("string").alias("label"), F.xxhash64(text).alias("key")
    )
    with Scratch(documents.sparkSession) as scratch:
        examples = examples.filter(text.rlike(r"\p{L}"))
        sample = scratch.keep(
            sample_per_label(examples, max_per_language, scratch, total=sample_rows)
        )
        weights_per_centroid = max(
            1,
            max_weights
            // max(1, num_clusters * sample.select("label").distinct().count()),
        )
        idf = _compute_idf(sample)
        shard_clusters = _group_into_shards(sample).applyInArrow(
            lambda shard: _cluster_shard(shard, vectorizer, idf, num_clusters),
            _CLUSTER_SCHEMA,
        )
        fitted = shard_clusters.groupBy("label").applyInArrow(
            lambda clusters: _merge_clusters(
                clusters, num_clusters, weights_per_centroid
            ),
            _LANGUAGE_SCHEMA,
        )
        fitted = fitted.toArrow().sort_by("label").to_pydict()
    return LanguageModel(
        fitted["label"],
        idf,
        np.frombuffer(b"".join(fitted["features"]), np.uint16),
        np.frombuffer(b"".join(fitted["weights"]), np.float32),
        sizes_to_offsets(np.ravel(fitted["lengths"])),
        fitted["sizes"],
        fitted["cosines"],
    )


def _make_language_identifier(shared: Broadcast, tolerance: float) -> BatchFunction:
    model, vectorizer = shared.value, _Vectorizer()
    num_centroids = len(model.bounds) - 1
    dense_block = lru_cache(maxsize=1)(model.dense_block)

    def identify(
        vector: _SparseVector, centroid_index: int, cosine: float
    ) -> tuple[str, str, float]:
        if not len(vector.features) or not num_centroids:
            return UNDETERMINED, UNDETERMINED, 0.0
        lang_index = centroid_index * len(model.languages) // num_centroids
        score = min(cosine, 1.0)
        expected_score = np.interp(
            len(vector.features),
            model.usual_sizes[lang_index],
            model.usual_cosines[lang_index],
        )
        nearest = model.languages[lang_index]
        return (
            nearest if score >= tolerance * expected_score else UNDETERMINED,
            nearest,
            score,
        )

    def identify_batch(texts: list[str]) -> list[tuple]:
        vectors = vectorizer.vectors(texts, model.idf)
        best_centroids = np.zeros(len(texts), int)
        best_scores = np.zeros(len(texts))
        for start in range(0, num_centroids, _CENTROIDS_PER_BLOCK):
            cosines = _cosine_similarities(vectors, dense_block(start))
            block_max = cosines.max(axis=1)
            improved = block_max > best_scores + _TIE_TOLERANCE
            best_centroids[improved] = (
                start
                + (cosines >= block_max[:, None] - _TIE_TOLERANCE).argmax(axis=1)[
                    improved
                ]
            )
            best_scores[improved] = block_max[improved]
        return list(
            zip(*map(identify, vectors, best_centroids.tolist(), best_scores.tolist()))
        )

    return identify_batch


def identify_languages(
    documents: DataFrame, model: LanguageModel, tolerance: float = 0.6
) -> DataFrame:
    """Identify the language of each full text in ``documents`` (doc_id, text), without a shuffle.

    Each text is scored against all centroids. Returns one row per input row: doc_id, ``language``,
    the ``nearest`` centroid's language (ties are broken alphabetically), and the cosine similarity
    to that centroid as ``score``. ``language`` is ``und`` if the score is below ``tolerance`` times
    the expected score for texts of that size.

    Null texts, texts without letters, and all texts if the model has no languages get ``und`` in
    both language columns and a score of 0. Duplicate rows and null ids get no special handling,
    other columns are ignored, and empty input returns no rows.
    """
    make_identifier = partial(
        _make_language_identifier, broadcast_model(documents, model), tolerance
    )
    prediction = apply_text_udf(
        F.col("text"),
        make_identifier,
        "language: string, nearest: string, score: double",
    )
    return documents.select("doc_id", prediction.alias("found")).select(
        "doc_id", "found.*"
    )
