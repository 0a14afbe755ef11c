"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fundarium.llm.jobs import PACKING_TOKENIZER, read_table
from fundarium.llm.tokenizing import tokenizer_path
from fundarium.sources.scratch import Scratch
from tests.llm.support import make_documents_df, table, words
from tests.support import values

BENCHMARK_ITEM = words(20, seed=-1)
CLEAN_DOCS = {
    doc_id: " ".join(words(60, seed=doc_id, vocabulary=300))
    for doc_id in range(100, 200)
}
TOXIC_DOCS = {
    doc_id: " ".join([*words(60, seed=doc_id, vocabulary=300), "gronk"])
    for doc_id in range(200, 240)
}
EDGE_CASE_DOCS = {
    1: None,
    2: "",
    3: f"{CLEAN_DOCS[150].upper()} too",
    4: " ".join([*BENCHMARK_ITEM[10:], "and", *BENCHMARK_ITEM[:10]]),
    5: "Write to nobody@example.org today.",
    6: " ".join(f"long{i}" for i in range(100_000)),
    7: 'token = "made0up1for2the3test"',
    None: "A document without an id.",
}


def write_corpus(spark, output_dir, rows, labels, benchmark_items):
    tables = {
        "documents": make_documents_df(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": table(spark, "doc_id long, toxic int", labels),
        "benchmark": table(spark, "item_id long, text string", benchmark_items),
    }
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rows = [*(CLEAN_DOCS | TOXIC_DOCS | EDGE_CASE_DOCS).items(), (5, EDGE_CASE_DOCS[5])]
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in range(110, 235)]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        rows,
        labels,
        [(1, " ".join(BENCHMARK_ITEM))],
    )


def test_each_stage_affects_expected_documents_and_preserves_schema(spark, corpus):
    docs_df, affected_ids = read_table(spark, corpus, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = Scratch(spark).keep(stage(spark, docs_df, corpus))
        assert output_df.dtypes == docs_df.dtypes
        affected_ids[name], docs_df = [
            doc_id for (doc_id,) in values(docs_df.exceptAll(output_df), "doc_id")
        ], output_df
    assert affected_ids == {
        "toxicity": list(TOXIC_DOCS),
        "near_duplicates": [5, 150],
        "decontamination": [4],
        "pii": [5, 7],
    }
    assert values(docs_df.filter("doc_id = 5"), "text", "n_chars") == [
        ("Write to [EMAIL] today.", 23)
    ]


def test_output_sequences_decode_to_retained_documents(spark, corpus, tmp_path):
    output_path = str(tmp_path / "sequences")
    pieces = []
    corpus_pipeline.main(["--tables", corpus, "--out", output_path])
    for row in spark.read.parquet(output_path).collect():
        parts = np.split(np.frombuffer(row.token_ids, "<u4"), np.cumsum(row.lengths))
        pieces += zip(row.doc_ids, row.starts, (part.tolist() for part in parts))
    tokens_by_doc = {}
    for doc_id, _, part in sorted(pieces, key=lambda piece: piece[1]):
        tokens_by_doc.setdefault(doc_id, []).extend(part)

    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    expected = (
        CLEAN_DOCS
        | EDGE_CASE_DOCS
        | {1: "", 5: "Write to [EMAIL] today.", 7: 'token = "[SECRET]"'}
    )
    del expected[4], expected[150]
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == expected


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()
