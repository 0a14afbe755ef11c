import hashlib
import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from fundarium.llm.jobs import audit_received_texts, read_table
from fundarium.llm.manifest import (
    DOCUMENT_FIELDS,
    build_manifest,
    leaf_digest,
    verify_documents,
)
from tests.llm.support import assert_native_plan, table
from tests.support import settings, values

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row[:5]
        )
    )


def reference_merkle_tree(digests, fanout):
    """Return the Merkle root and the inclusion proof for each leaf."""
    if len(digests) == 1:
        return digests[0], [[]]
    chunks = [
        digests[start : start + fanout] for start in range(0, len(digests), fanout)
    ]
    root, proofs = reference_merkle_tree(
        [sha256_hex(*chunk) for chunk in chunks], fanout
    )
    return root, [
        [(chunk[:i], chunk[i + 1 :]), *proof]
        for chunk, proof in zip(chunks, proofs)
        for i in range(len(chunk))
    ]


def reference_manifest(rows, fanout=8):
    """Yield each row with its subtree root, the Merkle root and its inclusion proof."""

    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            leaf_of(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    subtrees = [
        reference_merkle_tree(list(map(leaf_of, group)), fanout) for group in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    for group, (subroot, proofs), subroot_proof in zip(
        groups, subtrees, subroot_proofs
    ):
        yield from (
            (row, subroot, root, proof + subroot_proof)
            for row, proof in zip(group, proofs)
        )


def reference_audit(rows):
    """Return the expected audit results for rows whose last field is the received text."""
    results = []
    for row, subroot, root, proof in reference_manifest(rows):
        digest = leaf_of((*row[:4], row[5]))
        for left, right in proof:
            digest = sha256_hex(*left, digest, *right)
        siblings_digest = sha256_hex(
            *(sibling for left, right in proof for sibling in left + right)
        )
        results.append(
            (
                row[0],
                leaf_of(row),
                subroot,
                root,
                siblings_digest,
                digest,
                digest == root,
            )
        )
    return results


def test_proofs_match_reference_across_group_sizes_and_partitions(spark):
    group_sizes = {
        None: 2,
        "": 1,
        "a": 3,
        "B": 4,
        "é": 9,
        "\uffff": 10,
        "😀": 27,
        "b": 28,
        "hot": 250,
        "z": 1,
    }
    langs = [lang for lang, size in group_sizes.items() for _ in range(size)]
    ids = random.Random(1).sample(range(-1000, 1000), len(langs))
    rows = [(doc_id, "web", lang, 5, f"{doc_id} é") for doc_id, lang in zip(ids, langs)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest = build_manifest(table(spark, DOCUMENT_SCHEMA, rows), fanout=3)

    expected = sorted(
        (row[0], leaf_of(row), *rest)
        for row, *rest in reference_manifest(rows, fanout=3)
    )
    assert (
        sorted(manifest.proofs.collect()) == expected
        and manifest.root == expected[0][3]
    )
    assert values(
        manifest.nodes.filter("group = 'B' AND level > 0"), "level", "first", "last"
    ) == [
        (1, 0, 2),
        (1, 3, 3),
        (2, 0, 3),
    ]
    assert_native_plan(manifest.proofs)


def test_audit_flags_only_modified_texts_among_edge_cases(spark):
    # Synthetic data: the mismatched received texts are corrupted on purpose.
    rows = [
        (None, None, None, None, None, None),
        (None, "-", "en", 0, "", None),
        *[(1, "web", "en", 1, "A", "A")] * 70,
        (1, "web", "en", 1, "B", "b"),
        (2, "1:a", "en", -1, None, ""),
        (3, "web", "de", 2_000_000, "é" * 2_000_000, "é" * 1_999_999 + "e"),
    ]
    actual = values(
        audit_received_texts(
            table(spark, f"{DOCUMENT_SCHEMA}, received_text string", rows)
        )
    )
    assert Counter(actual) == Counter(reference_audit(rows))
    assert [row[0] for row in actual if not row[-1]] == [None, 1, 2, 3]


def test_root_is_leaf_for_single_document_and_none_for_empty_input(spark):
    row = (1, "web", "en", 2, "hé")
    single, empty = (
        build_manifest(table(spark, DOCUMENT_SCHEMA, rows)) for rows in ([row], [])
    )
    assert single.root == sha256_hex("1:1", "3:web", "2:en", "1:2", "3:hé")
    assert single.proofs.collect() == [(1, single.root, single.root, single.root, [])]
    assert empty.root is None and empty.proofs.isEmpty()
    with pytest.raises(ValueError, match="two children"):
        build_manifest(table(spark, DOCUMENT_SCHEMA, [row]), fanout=1)


def test_persisted_manifest_verifies_sample_and_rejects_forgery(
    spark, sample_dir, sample_documents, tmp_path
):
    sample_df = read_table(spark, sample_dir, "documents")
    manifest = build_manifest(sample_df)
    rows = [tuple(map(row.get, DOCUMENT_FIELDS)) for row in sample_documents]
    assert manifest.root == next(reference_manifest(rows))[2]
    manifest.proofs.write.parquet(str(tmp_path / "proofs"))

    proofs_df = spark.read.parquet(str(tmp_path / "proofs"))
    forged_df = sample_df.filter("doc_id = 7").withColumn("source", F.lit("elsewhere"))
    reused_proof_df = forged_df.select("doc_id", leaf_digest().alias("leaf")).join(
        proofs_df.drop("leaf"), "doc_id"
    )
    result_df = verify_documents(
        sample_df.union(forged_df),
        proofs_df.unionByName(reused_proof_df),
        manifest.root,
    )
    assert values(result_df.groupBy("verified").count()) == [
        (False, 1),
        (True, len(rows)),
    ]


def test_rejects_forgery_whose_leaf_digest_is_embedded_in_another_document(spark):
    # Synthetic data: a forged document and a carrier document that embeds its leaf digest to fake a proof.
    forged_row = (9, "web", "en", 6, "forged")
    carrier_row = (1, "web", "en", 68, f"see {leaf_of(forged_row)}")
    manifest = build_manifest(
        table(spark, DOCUMENT_SCHEMA, [carrier_row, (2, "web", "en", 1, "b")])
    )

    preimage_prefix = "1:13:web2:en2:6868:see "
    assert sha256_hex(preimage_prefix, leaf_of(forged_row)) == leaf_of(carrier_row)
    forged_step = F.struct(
        F.lit([preimage_prefix]).alias("left"),
        F.array().cast("array<string>").alias("right"),
    )
    forged_columns = {
        "leaf": F.lit(leaf_of(forged_row)),
        "proof": F.concat(F.array(forged_step), "proof"),
    }
    proofs_df = manifest.proofs.unionByName(
        manifest.proofs.filter("doc_id = 1").withColumns(forged_columns)
    )
    assert values(
        verify_documents(
            table(spark, DOCUMENT_SCHEMA, [carrier_row, forged_row]),
            proofs_df,
            manifest.root,
        )
    ) == [
        (1, True),
        (9, False),
    ]
