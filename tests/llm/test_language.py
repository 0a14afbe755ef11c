import math
import pickle
import random
import re
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundarium.llm.jobs import document_languages, read_table
from fundarium.llm.language import fit_languages, identify_languages
from tests.llm.support import make_documents_df, make_random_texts, table
from tests.support import values

# Synthetic languages. "bb" uses two scripts, and "cc" is excluded from training.
SYLLABLES = {
    "aa": [["ka", "lo", "mi", "tu", " "]],
    "bb": [["sch", "ung", "ei", "ber", " "], ["ша", "ун", "ей", "бер", " "]],
    "cc": [["qy", "xv", "zw", "ka", " "]],
}


def make_labelled_df(spark, rows):
    return table(spark, "text string, lang string", rows)


def make_language_texts(language, count, seed):
    return [
        text
        for script in SYLLABLES[language]
        for text in make_random_texts(script, count, 80, seed)
        if len(text) > 40
    ]


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (text, language)
        for language in ("aa", "bb")
        for text in make_language_texts(language, 100, seed=1)
    ]
    return make_labelled_df(
        spark, [*rows, *rows[:9], (None, "aa"), ("123", "dd"), ("qyxv", None)]
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_languages(examples)


def grams(text):
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d]+", text.lower())]
    ngrams = (
        word[i : i + size]
        for word in padded_words
        for size in (1, 2, 3)
        for i in range(len(word) - size + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def reference_language_detection(examples, texts, tolerance):
    """Cluster, classify and reject using dense vectors of unhashed n-grams. ``examples`` must be in training order."""
    vocabulary = sorted(
        {
            ngram
            for text in [*texts, *(text for text, _ in examples)]
            for ngram in grams(text)
        }
    )
    doc_freq = Counter(ngram for text, _ in examples for ngram in grams(text))
    idf = np.array(
        [
            1 + math.log((1 + len(examples)) / (1 + doc_freq[ngram]))
            for ngram in vocabulary
        ]
    )

    def l2_normalize(matrix):
        return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)

    def vectorize(documents):
        counts = np.array(
            [
                [term_freq[ngram] for ngram in vocabulary]
                for term_freq in map(grams, documents)
            ]
        )
        return l2_normalize(
            np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * idf
        )

    predictions, query_vectors = [], vectorize(texts)
    for language in sorted({language for _, language in examples}):
        train_vectors = vectorize(
            [text for text, label in examples if label == language]
        )
        centroids = train_vectors[:4]
        for _ in range(9):
            assignments = (train_vectors @ centroids.T).argmax(axis=1)
            centroids = l2_normalize(
                np.array(
                    [
                        train_vectors[assignments == cluster].sum(axis=0)
                        for cluster in range(4)
                    ]
                )
            )
        sizes, cosines = (
            np.count_nonzero(train_vectors, axis=1),
            train_vectors @ centroids.T,
        )
        size_bins = np.array_split(np.lexsort((cosines.argmax(axis=1), sizes)), 8)
        medians = (
            [0, *(np.median(metric[indices]) for indices in size_bins)]
            for metric in (sizes, cosines.max(axis=1))
        )
        scores, thresholds = (query_vectors @ centroids.T).max(
            axis=1
        ), tolerance * np.interp(np.count_nonzero(query_vectors, axis=1), *medians)
        predictions.append(
            [
                (language if score >= threshold else "und", language, score)
                for score, threshold in zip(scores, thresholds)
            ]
        )
    return [
        max(candidates, key=lambda prediction: prediction[2])
        for candidates in zip(*predictions)
    ]


def test_clustering_classification_and_rejection_match_reference(spark):
    syllables = {
        "aa": ["ka", "lo", "mi", " "],
        "bb": ["ka", "un", "ei", " "],
        "cc": ["lo", "un", "ша", " "],
    }
    rows = [
        (text, lang)
        for lang in syllables
        for text in make_random_texts(syllables[lang], 60, 14)
        if len(text) > 5
    ]
    examples = make_labelled_df(spark, set(rows))
    texts = [
        f"{text}ka"
        for text in make_random_texts(
            ["ka", "lo", "mi", "un", "ei", "ша", " ", " zw "], 200, 9, seed=2
        )
    ]

    expected = reference_language_detection(
        examples.orderBy(F.xxhash64("text")).select("text", "lang").collect(),
        texts,
        0.6,
    )
    assert {language for language, _, _ in expected} == {*syllables, "und"}
    actual = values(
        identify_languages(
            make_documents_df(spark, enumerate(texts)), fit_languages(examples)
        )
    )
    assert [row[1:3] for row in actual] == [row[:2] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[2] for row in expected], abs=1e-4
    )


def test_500_languages_fit_size_limits_and_ties_resolve_to_first_language(spark):
    def generate_texts(language, count, seed):
        rng = random.Random(language)
        vocabulary = ["".join(rng.choices(ascii_lowercase, k=5)) for _ in range(30)]
        return [
            " ".join(random.Random(seed + i).choices(vocabulary, k=30))
            for i in range(count)
        ]

    rows = [
        (text, f"l{language:03}")
        for language in range(500)
        for text in generate_texts(language, 8, seed=0)
    ]
    tied_rows = [(text, "twin") for text, _ in rows[:8]]
    model = fit_languages(
        make_labelled_df(spark, rows + tied_rows), sample_rows=3000, max_weights=300_000
    )
    assert (
        len(model.languages) == 501
        and 290_000 < len(model.weights) <= 300_000
        and len(pickle.dumps(model)) < 3e6
    )

    held_out_rows = [
        (language, *generate_texts(language, 1, seed=99)) for language in range(500)
    ]
    result_df = identify_languages(make_documents_df(spark, held_out_rows), model)
    assert values(result_df, "doc_id", "nearest") == [
        (language, f"l{language:03}") for language in range(500)
    ]


def test_score_is_tf_idf_cosine_similarity(spark):
    def vectorize(text):
        idf = {
            ngram: 1
            + math.log(
                3
                / (1 + sum(ngram in grams(train_text) for train_text, _ in train_rows))
            )
            for ngram in grams(text)
        }
        weights = {
            ngram: (1 + math.log(count)) * idf[ngram]
            for ngram, count in grams(text).items()
        }
        return {
            ngram: weight / math.hypot(*weights.values())
            for ngram, weight in weights.items()
        }

    train_rows = [("the cat, the hat", "en"), ("le thé", "fr")]
    text = "THE 2 Cats"
    cosine = sum(
        weight * vectorize(train_rows[0][0]).get(ngram, 0)
        for ngram, weight in vectorize(text).items()
    )
    result_df = identify_languages(
        make_documents_df(spark, [(1, text)]),
        fit_languages(make_labelled_df(spark, train_rows)),
    )
    assert values(result_df, "nearest", "score") == [
        ("en", pytest.approx(cosine, abs=1e-5))
    ]


@pytest.mark.parametrize("shard_bytes", [4 << 20, 2000])
def test_fits_centroid_per_script_and_rejects_unknown_language(
    spark, examples, monkeypatch, shard_bytes
):
    monkeypatch.setattr("fundarium.llm.language._SHARD_BYTES", shard_bytes)
    model = fit_languages(examples)
    rows = [
        (doc_id, text)
        for doc_id, language in enumerate(SYLLABLES)
        for text in make_language_texts(language, 30, seed=2)
    ]
    result_df = identify_languages(make_documents_df(spark, rows), model)
    assert values(result_df.select("doc_id", "language").distinct()) == [
        (0, "aa"),
        (1, "bb"),
        (2, "und"),
    ]
    assert min(values(result_df.filter("doc_id = 1"), "score")) > (0.8,)


def test_model_is_independent_of_partitioning(examples, model):
    refitted_model = fit_languages(examples.repartition(3))
    assert refitted_model.languages == ["aa", "bb"] and np.array_equal(
        refitted_model.dense_block(0), model.dense_block(0)
    )


def test_handles_edge_cases(spark, model):
    rows = [
        (None, "kalo"),
        (1, None),
        (2, ""),
        (3, "12 ½ \u0301😀"),
        *[(4, "SCHEI")] * 2,
        (5, "7 " * 500_000 + "kalo"),
    ]
    result_df = identify_languages(make_documents_df(spark, rows), model)
    assert values(result_df.select("doc_id", "nearest", F.col("score") > 0)) == [
        (None, "aa", True),
        *((doc_id, "und", False) for doc_id in (1, 2, 3)),
        *[(4, "bb", True)] * 2,
        (5, "aa", True),
    ]
    assert values(identify_languages(make_documents_df(spark, [(1, "語")]), model)) == [
        (1, "und", "aa", 0.0)
    ]
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()


def test_empty_training_set_predicts_undetermined(spark):
    result_df = identify_languages(
        make_documents_df(spark, [(1, "kalo")]),
        fit_languages(make_labelled_df(spark, [])),
    )
    assert values(result_df) == [(1, "und", "und", 0.0)]


def test_classifies_held_out_sample_documents_with_masked_labels(
    spark, sample_dir, tmp_path
):
    sample_df = read_table(spark, sample_dir, "documents")
    masked_df = sample_df.withColumn(
        "lang", F.expr("if(crc32(string(doc_id)) % 4 = 2, 'xx', lang)")
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    held_out_df = document_languages(spark, str(tmp_path)).filter("held_out")
    pairs = values(held_out_df.join(sample_df, "doc_id"), "lang", "lang_pred")
    assert len(pairs) > 200 and sum(
        label == predicted for label, predicted in pairs
    ) >= 0.98 * len(pairs)
