import hashlib
import re

import pytest
from pyspark.sql import functions as F

from fundarium.llm.infilling import (
    WORD_PATTERN,
    InfillingConfig,
    fill_in_middle,
    restore_text,
)
from fundarium.llm.jobs import infilling_digests
from fundarium.llm.sql import INFILLING_DIGESTS
from tests.llm.support import make_documents_df, make_random_texts
from tests.support import assert_matches_sql, get_executed_plan, values


def reference_infilling(doc_id, text, config):
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hashes, text = [
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    ], text or ""
    units = re.findall(f"{config.unit}|(?s:.)", text)
    markers = config.prefix_marker, config.suffix_marker, config.middle_marker
    if (
        not text
        or any(marker in text for marker in markers)
        or hashes[2] % 100 >= config.percent
    ):
        return doc_id, len(units), "plain", None, None, text

    middle_start, middle_end = sorted(value % (len(units) + 1) for value in hashes[:2])
    prefix, middle, suffix = map(
        "".join,
        (units[:middle_start], units[middle_start:middle_end], units[middle_end:]),
    )
    segments = dict(zip("psm", map(str.__add__, markers, (prefix, suffix, middle))))
    fim_format = "spm" if hashes[3] % 100 < config.suffix_first_percent else "psm"
    return (
        doc_id,
        len(units),
        fim_format,
        len(prefix),
        len(middle),
        "".join(map(segments.get, fim_format)),
    )


@pytest.mark.parametrize(
    "how",
    [
        InfillingConfig(),
        InfillingConfig(WORD_PATTERN, 1, 70, 20, "<|pre|>", "<|suf|>", "$1\\"),
        InfillingConfig(unit="a+"),
    ],
)
def test_splits_match_reference_and_text_round_trips(spark, how):
    # Synthetic, deliberately adversarial text.
    fragments = [
        *"\n\n\n\r aa<>PSM\x00\x85é😀\u2028\ufeff",
        "\r\n",
        "<P",
        "S>",
        "<|pre|",
        "e\u0301",
    ]
    rows = list(
        enumerate(
            [*make_random_texts(fragments, 3000, 25), "a\n<M>\nb", "<|suf|>", "$1\\"],
            -500,
        )
    )
    result_df = fill_in_middle(make_documents_df(spark, rows), how)
    assert values(result_df) == [reference_infilling(*row, how) for row in rows]
    assert values(result_df.select("form").distinct()) == [
        ("plain",),
        ("psm",),
        ("spm",),
    ]
    assert (
        values(
            result_df.select("doc_id", restore_text(F.col("text"), F.col("form"), how))
        )
        == rows
    )


def test_handles_edge_cases_without_shuffle(spark):
    rows = [
        (None, "a\nb\n"),
        (1, None),
        (2, ""),
        *[(3, "x\ny\nz")] * 2,
        (4, "é\n" * 10**6),
        (5, "word " * 10**6),
    ]
    result_df = fill_in_middle(make_documents_df(spark, rows))
    assert values(result_df) == [
        reference_infilling(*row, InfillingConfig()) for row in rows
    ]
    assert values(result_df.filter("doc_id < 3")) == [
        (doc_id, 0, "plain", None, None, "") for doc_id in (1, 2)
    ]
    plan = get_executed_plan(result_df)
    assert "Exchange" not in plan and plan.count("cut_all") == 1
    assert fill_in_middle(make_documents_df(spark, [])).isEmpty()


def test_handles_line_count_above_regex_backtracking_limit(spark):
    result_df = fill_in_middle(make_documents_df(spark, [(1, "\n" * 12_000_000)]))
    assert values(result_df.select("n", F.length("text"))) == [(12_000_000, 12_000_009)]


def test_sample_digests_match_sql(spark, sample_dir):
    assert (
        assert_matches_sql(
            infilling_digests(spark, sample_dir), INFILLING_DIGESTS, sample_dir
        )
        > 0
    )
