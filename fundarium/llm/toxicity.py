"""Toxicity scoring with logistic regression over hashed word n-grams and skip-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Each
feature has its own learning rate, and L1 regularization leaves all but a few weights at exactly zero.
Features are scaled by their log-count ratios, following Wang and Manning, "Baselines and Bigrams" (2012),
so that a few labeled examples are enough for a predictive word to overcome the L1 penalty.

Tokenization and n-gram counting are distributed. Only the short lists of selected features are sent
to a single learner, which processes them in a deterministic order. The model therefore matches
single-process training: a rare insult counts regardless of how its few examples are partitioned.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundarium.llm.columns import BatchFunction, apply_text_udf, broadcast_model
from fundarium.llm.sampling import sample_per_label
from fundarium.llm.texts import (
    WordHasher,
    HashedWords,
    to_binary_array,
    run_starts,
    iter_text_batches,
)
from fundarium.operators.dedup import get_first_per_key
from fundarium.sources.scratch import Scratch

# Unigrams and word pairs are hashed into separate index ranges; the bias has the last index.
_HASH_BITS = 23
_FIRST_PAIR = 1 << _HASH_BITS
_BIAS = 2 << _HASH_BITS
_DIMENSIONS = _BIAS + 1

# Word prefixes of these lengths are also features, so inflected forms of a word share evidence.
_STEM_LENGTHS = (4, 6)
# Distances between the words of a pair: bigrams, and skip-grams that skip one or two words.
_SKIPGRAM_DISTANCES = (1, 2, 3)
# Word pairs are numerous and mostly rare, so they are down-weighted and need more evidence for a nonzero weight.
_SKIPGRAM_WEIGHT = 0.25
# Additive smoothing for the log-count ratio: pseudo-documents per feature, split in proportion to the two labels.
_PRIOR_TEXTS = 4
# Select features found in multiple toxic texts, with a toxic count over this many standard deviations above chance.
_DEVIATIONS = 2

# Text batch size and feature range size for counting. They keep counts and offsets within 16 bits.
_COUNT_BATCH_BYTES = 1 << 20
_FEATURE_RANGE_SIZE = 1 << 16


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``per_label`` caps the number of documents sampled for each label (toxic and clean)."""

    per_label: int = 15_000
    epochs: int = 6
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.01

    def weights(self, z: np.ndarray, root_n: np.ndarray) -> np.ndarray:
        """Apply the proximal step to the adjusted gradient sums and the square roots of the squared gradient sums."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + root_n) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse ``weights`` and their sorted feature ids (``coordinates``), bias last. The hash space bounds the size."""

    coordinates: np.ndarray
    weights: np.ndarray


def _hash_ngrams(
    words: HashedWords, stems: Sequence[HashedWords]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the text index and feature id of every occurrence."""
    text_indices = words.owners()
    for unigrams in (words, *stems):
        yield text_indices, (unigrams.hashes >> (64 - _HASH_BITS)).view(np.int64)
    for distance in _SKIPGRAM_DISTANCES:
        hashes, start_indices = words.grams((0, distance))
        yield text_indices[start_indices], _FIRST_PAIR + (
            hashes >> (64 - _HASH_BITS)
        ).view(np.int64)


def _extract_features(
    hasher: WordHasher, texts: list[str], feature_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted text indices and feature ids for the n-grams in ``feature_mask``, and each text's length norm.

    A feature counts once per text. The length norm slightly down-weights features in long texts, which
    contain more n-grams of every kind. The last feature of every text is the bias, which is not normalized.
    """
    words, *stems = hasher.read_with_stems(texts, _STEM_LENGTHS)
    flat_indices = [np.arange(len(texts)) * _DIMENSIONS + _BIAS]
    for text_indices, feature_ids in _hash_ngrams(words, stems):
        selected = np.flatnonzero(feature_mask[feature_ids])
        flat_indices.append(
            text_indices[selected] * _DIMENSIONS + feature_ids[selected]
        )
    flat_indices = np.sort(np.concatenate(flat_indices))
    text_indices, feature_ids = np.divmod(
        flat_indices[run_starts(flat_indices)], _DIMENSIONS
    )
    return (
        text_indices,
        feature_ids,
        (np.maximum(np.diff(words.bounds), 30) / 300) ** -0.25,
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


class FtrlLearner:
    """FTRL-Proximal optimizer that holds the ``z`` and ``root_n`` accumulators for ``size`` weights.

    The minority class in ``label_counts`` is up-weighted by the square root of the class imbalance ratio.
    """

    def __init__(self, size: int, label_counts: Sequence[int], config: TrainingConfig):
        self.z = np.zeros(size)
        self.root_n = np.zeros(size)
        self._training = config
        self._importance = np.sqrt(max(label_counts) / np.maximum(label_counts, 1))

    def learn(self, weight_indices: np.ndarray, values: np.ndarray, label: int) -> None:
        old_z = self.z[weight_indices]
        old_root_n = self.root_n[weight_indices]
        weights = self._training.weights(old_z, old_root_n)
        gradient = (
            self._importance[label] * (_sigmoid(weights @ values) - label) * values
        )
        self.root_n[weight_indices] = new_root_n = np.sqrt(old_root_n**2 + gradient**2)
        self.z[weight_indices] = (
            old_z
            + gradient
            - (new_root_n - old_root_n) / self._training.alpha * weights
        )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a row per text batch, label and feature range, with ``offsets`` and document frequencies (``holders``)."""
    hasher = WordHasher.alphanumeric()
    all_features = np.broadcast_to(True, _DIMENSIONS)
    range_edges = np.arange(0, _DIMENSIONS, _FEATURE_RANGE_SIZE)
    for batch in batches:
        for label in (0, 1):
            for texts in iter_text_batches(
                batch["text"].filter(pc.equal(batch["label"], label)),
                _COUNT_BATCH_BYTES,
            ):
                feature_ids, doc_freqs = np.unique(
                    _extract_features(hasher, texts, all_features)[1],
                    return_counts=True,
                )
                bounds = np.searchsorted(feature_ids, range_edges)
                packed_arrays = (
                    to_binary_array(values.astype(np.uint16), bounds)
                    for values in (feature_ids % _FEATURE_RANGE_SIZE, doc_freqs)
                )
                columns = [
                    range_edges[:-1],
                    np.full(len(range_edges) - 1, label),
                    *(packed.cast(pa.binary()) for packed in packed_arrays),
                ]
                yield pa.record_batch(
                    columns, names=["start", "label", "offsets", "holders"]
                )


def _merge_document_frequencies(tallies: pa.Table) -> pa.Table:
    """Sum a range's document frequencies by label, keeping the features found in multiple toxic texts.

    An extra row with a null ``coordinate`` holds the totals over all features in the range.
    """
    counts = np.zeros((2, _FEATURE_RANGE_SIZE), np.int64)
    for label, offsets, doc_freqs in zip(
        tallies["label"].to_pylist(), tallies["offsets"], tallies["holders"]
    ):
        counts[label, np.frombuffer(offsets.as_py(), np.uint16)] += np.frombuffer(
            doc_freqs.as_py(), np.uint16
        )
    candidate_offsets = np.flatnonzero(counts[1] > 1)
    clean_counts, toxic_counts = np.column_stack(
        (counts[:, candidate_offsets], counts.sum(axis=1))
    )
    feature_ids = pa.array(
        [*(candidate_offsets + tallies["start"][0].as_py()).tolist(), None], pa.int64()
    )
    return pa.table(
        {"coordinate": feature_ids, "clean": clean_counts, "toxic": toxic_counts}
    )


def toxic_log_ratios(doc_freqs: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return each feature's smoothed log-count ratio of toxic to clean texts.

    ``doc_freqs`` has one row per label, and ``totals`` holds each label's sum over all features. Ratios
    are clipped at 0 so that harmless words cannot offset an insult.
    """
    clean_counts, toxic_counts = (
        doc_freqs * (totals.sum() / totals[:, None]) + _PRIOR_TEXTS
    )
    return np.log(toxic_counts / clean_counts).clip(min=0)


def _select_toxic_features(examples: DataFrame, scratch: Scratch) -> ToxicityModel:
    """Select the bias and the features overrepresented in the sample's toxic texts, with their scales as weights."""
    partial_counts = examples.mapInArrow(
        _count_document_frequencies,
        "start long, label long, offsets binary, holders binary",
    )
    feature_counts = scratch.keep(
        partial_counts.groupBy("start").applyInArrow(
            _merge_document_frequencies, "coordinate long, clean long, toxic long"
        )
    )
    totals_row = (
        feature_counts.filter("coordinate IS NULL")
        .agg(F.sum("clean"), F.sum("toxic"))
        .first()
    )
    totals = np.array([1 + (total or 0) for total in totals_row])

    base_rate = float(totals[1] / totals.sum())
    expected = (F.col("clean") + F.col("toxic")) * base_rate
    selected_df = feature_counts.dropna().filter(
        F.col("toxic") > expected + _DEVIATIONS * F.sqrt(expected * (1 - base_rate))
    )
    feature_ids, *doc_freqs = (
        column.to_numpy()
        for column in selected_df.toArrow().sort_by("coordinate").columns
    )
    scales = toxic_log_ratios(np.array(doc_freqs), totals) * np.where(
        feature_ids < _FIRST_PAIR, 1, _SKIPGRAM_WEIGHT
    )
    return ToxicityModel(np.append(feature_ids, _BIAS), np.append(scales, 1))


def _make_feature_extractor(
    model: ToxicityModel,
) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Wrap ``_extract_features`` to keep only the model's features and return weight indices instead of feature ids."""
    hasher = WordHasher.alphanumeric()
    feature_mask = np.zeros(_DIMENSIONS, bool)
    feature_mask[model.coordinates] = True

    def extract(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text_indices, feature_ids, length_norms = _extract_features(
            hasher, texts, feature_mask
        )
        return (
            text_indices,
            np.searchsorted(model.coordinates, feature_ids),
            length_norms,
        )

    return extract


def _make_example_reader(telling: Broadcast) -> BatchFunction:
    extract = _make_feature_extractor(telling.value)

    def featurize(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        text_indices, weight_indices, length_norms = extract(texts)
        return (
            to_binary_array(
                weight_indices.astype(np.int32),
                np.searchsorted(text_indices, np.arange(len(texts) + 1)),
            ),
            length_norms,
        )

    return featurize


def _train_weights(
    examples: DataFrame, telling: ToxicityModel, config: TrainingConfig
) -> np.ndarray:
    """Train weights for the selected features (``telling``) in one task, reading examples in hash order each epoch."""
    label_counts = tuple(
        examples.agg(
            F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)
        ).first()
    )
    num_features = len(telling.coordinates)
    features_broadcast = broadcast_model(examples, telling)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = FtrlLearner(num_features, label_counts, config)
        scales = features_broadcast.value.weights
        for batch in batches:
            for packed_indices, length_norm, label in zip(
                *(batch[name].to_pylist() for name in ("places", "damping", "label"))
            ):
                weight_indices = np.frombuffer(packed_indices, np.int32).astype(np.intp)
                values = scales[weight_indices] * length_norm
                values[-1] = 1
                learner.learn(weight_indices, values, label)
        yield pa.record_batch(
            [config.weights(learner.z, learner.root_n)], names=["weight"]
        )

    features = apply_text_udf(
        F.col("text"),
        partial(_make_example_reader, features_broadcast),
        "places: binary, damping: double",
    )
    features_df = (
        examples.select("key", "label", features.alias("grams"))
        .select("key", "label", "grams.*")
        .repartition(1)
    )
    epochs_df = features_df.withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), F.lit(config.epochs)))
    )
    weights_df = epochs_df.sortWithinPartitions("epoch", "key", "label").mapInArrow(
        train_partition, "weight double"
    )
    return (
        weights_df.toArrow()["weight"].to_numpy()
        if any(label_counts)
        else np.zeros(num_features)
    )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the full text of a bounded sample of the ``documents`` that have ``labels`` (doc_id, toxic).

    The model is independent of the input partitioning and of the number of tasks that read the sample.

    Null ids and labels other than 0 and 1 are ignored. If an id has multiple texts, the one with the
    lowest hash is used. Texts are deduplicated per label, and a null text is treated as empty. With no
    training examples, the model scores every text 0.5.
    """
    valid_labels = labels.filter(F.col("toxic").cast("int").isin(0, 1))
    keyed_labels = valid_labels.select(
        "doc_id",
        F.col("toxic").cast("int").alias("label"),
        F.xxhash64("doc_id").alias("key"),
    )
    texts = documents.select("doc_id", F.col("text").cast("string")).withColumn(
        "key", F.xxhash64("text")
    )
    with Scratch(documents.sparkSession) as scratch:
        sampled_labels = sample_per_label(keyed_labels, config.per_label, scratch).drop(
            "key"
        )
        examples = get_first_per_key(
            texts.join(F.broadcast(sampled_labels), "doc_id"),
            ["doc_id", "label"],
            "key",
            ["text"],
        )
        examples = scratch.keep(examples.dropDuplicates(["key", "label"]))
        selected_features = _select_toxic_features(examples, scratch)
        weights = (
            _train_weights(examples, selected_features, config)
            * selected_features.weights
        )
    keep_mask = (weights != 0) | (selected_features.coordinates == _BIAS)
    return ToxicityModel(
        selected_features.coordinates[keep_mask].astype(np.int32),
        weights[keep_mask].astype(np.float32),
    )


def _make_scorer(shared: Broadcast) -> BatchFunction:
    extract = _make_feature_extractor(shared.value)
    weights = shared.value.weights

    def score(texts: list[str]) -> tuple[np.ndarray]:
        text_indices, weight_indices, length_norms = extract(texts)
        values = np.where(
            weight_indices == len(weights) - 1, 1, length_norms[text_indices]
        )
        return (_sigmoid(np.bincount(text_indices, weights[weight_indices] * values)),)

    return score


def _score_column(documents: DataFrame, model: ToxicityModel) -> Column:
    return apply_text_udf(
        F.col("text"),
        partial(_make_scorer, broadcast_model(documents, model)),
        "score: double",
    )["score"]


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Score the full text of each row in ``documents`` (doc_id, text), without a shuffle.

    Returns one row per input row: doc_id, a ``score`` from 0 to 1 that depends only on the text, and
    ``predicted``, which is 1 if the score is at least ``threshold``. A null or empty text is scored on
    the bias alone. Duplicate rows and null ids are scored normally, other columns are ignored, and
    empty input produces empty output.
    """
    scored_df = documents.select(
        "doc_id", _score_column(documents, model).alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below ``threshold``, keeping all columns."""
    return documents.filter(_score_column(documents, model) < threshold)
