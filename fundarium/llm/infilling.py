"""Fill-in-the-middle (FIM) transformation of training texts.

The PSM and SPM formats follow Bavarian et al., "Efficient Training of Language Models to Fill in the
Middle" (2022). A text is split only between *units*, such as lines. A single ``fullmatch`` of ``(unit)*``
finds them all, because the ``regex`` library captures every repetition of a group: the list of end
offsets gives the unit count from its length, and both split points from two lookups.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundarium.llm.texts import iter_text_batches

LINE_PATTERN = r"[^\n]*\n|[^\n]+"
WORD_PATTERN = r"\S+\s*|\s+"

_SPLIT_POINTS_TYPE = pa.struct(
    dict.fromkeys(("n", "prefix_end", "middle_end"), pa.int64())
)


@dataclass(frozen=True)
class InfillingConfig:
    """Split and marker settings. Randomness derives from ``seed`` and the document id, so runs are reproducible.

    ``unit`` is a regex that must not match the empty string; any character it does not match becomes
    its own unit. ``percent`` of the texts are transformed, and ``suffix_first_percent`` of those
    use the suffix-first (SPM) format. Markers must not overlap each other or themselves.
    """

    unit: str = LINE_PATTERN
    seed: int = 7
    percent: int = 100
    suffix_first_percent: int = 50
    prefix_marker: str = "<P>"
    suffix_marker: str = "<S>"
    middle_marker: str = "<M>"

    def markers(self) -> tuple[Column, Column, Column]:
        return (
            F.lit(self.prefix_marker),
            F.lit(self.suffix_marker),
            F.lit(self.middle_marker),
        )


def _seeded_random_values(seed: int) -> list[Column]:
    """Return four unsigned 32-bit integers taken from the start of the SHA-256 digest of ``<seed>:<doc_id>``."""
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    return [
        F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    ]


def _choose_split_points(
    unit: str, text: Column, first_draw: Column, second_draw: Column
) -> Column:
    """Return the unit count ``n`` and the end offsets of the prefix and middle, in code points.

    The UDF returns only these numbers, so the text is not serialized back from Python.
    """
    # Repeating in atomic groups keeps every capture but discards backtracking state, which has a memory limit.
    units_pattern = f"(?>({unit}|(?s:.)){{1,1024}})*"

    def find_split_points(text: str, *draws: int) -> tuple[int, ...]:
        unit_ends = regex.fullmatch(units_pattern, text).ends(1)
        unit_counts = sorted(draw % (len(unit_ends) + 1) for draw in draws)
        return len(unit_ends), *(
            unit_ends[count - 1] if count else 0 for count in unit_counts
        )

    @F.arrow_udf("struct<n: long, prefix_end: long, middle_end: long>")
    def find_split_points_batch(
        texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        decoded = (text for batch in iter_text_batches(texts) for text in batch)
        return pa.array(
            list(
                map(
                    find_split_points,
                    decoded,
                    first_draws.to_pylist(),
                    second_draws.to_pylist(),
                )
            ),
            _SPLIT_POINTS_TYPE,
        )

    return find_split_points_batch(text, first_draw, second_draw)


def fill_in_middle(
    documents: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Split each full text of ``documents`` (doc_id, text) in three and move the middle to the end, without a shuffle.

    Returns one row per input row: doc_id, the unit count ``n``, the ``form``, prefix_chars and
    middle_chars in code points, and the transformed ``text``. The forms are::

        psm    <P>prefix<S>suffix<M>middle
        spm    <S>suffix<P>prefix<M>middle
        plain  the unchanged text, with null for both lengths

    A null text is treated as empty. Empty texts stay plain, as do texts that contain a marker, which
    could not be restored unambiguously. Any of the three segments may be empty; the middle is empty
    when the split points coincide. Texts may have any length; a task needs a few dozen bytes per unit
    of the text it is splitting. A null id is hashed as an empty string, and duplicate rows get the
    same result. Other columns are ignored, and empty input produces an empty result.
    """
    text, (first_draw, second_draw, apply_draw, form_draw) = F.col(
        "text"
    ), _seeded_random_values(config.seed)
    prefix_marker, suffix_marker, middle_marker = markers = config.markers()
    is_plain = (
        (text == "")
        | reduce(or_, map(text.contains, markers))
        | (apply_draw % 100 >= config.percent)
    )
    form = (
        F.when(is_plain, "plain")
        .when(form_draw % 100 < config.suffix_first_percent, "spm")
        .otherwise("psm")
    )

    texts = documents.select(
        "doc_id", F.coalesce(text.cast("string"), F.lit("")).alias("text")
    )
    with_splits = texts.withColumns(
        {
            "cuts": _choose_split_points(config.unit, text, first_draw, second_draw),
            "form": form,
        }
    )
    prefix_end = F.col("cuts.prefix_end")
    middle_end = F.col("cuts.middle_end")
    form = F.col("form")
    prefix = F.concat(prefix_marker, F.left(text, prefix_end))
    middle = F.concat(
        middle_marker, F.substr(text, prefix_end + 1, middle_end - prefix_end)
    )
    suffix = F.concat(suffix_marker, F.substr(text, middle_end + 1))
    fim_text = F.when(form == "psm", F.concat(prefix, suffix, middle))
    fim_text = fim_text.when(form == "spm", F.concat(suffix, prefix, middle))
    return with_splits.select(
        "doc_id",
        "cuts.n",
        form,
        F.when(form != "plain", prefix_end).alias("prefix_chars"),
        F.when(form != "plain", middle_end - prefix_end).alias("middle_chars"),
        fim_text.otherwise(text).alias("text"),
    )


def restore_text(
    text: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text from the ``text`` and ``form`` produced by ``fill_in_middle``."""
    prefix_marker, suffix_marker, middle_marker = config.markers()

    def extract_between(start_marker: Column, end_marker: Column) -> Column:
        return F.split_part(
            F.split_part(text, start_marker, F.lit(2)), end_marker, F.lit(1)
        )

    prefix = extract_between(
        prefix_marker, F.when(form == "psm", suffix_marker).otherwise(middle_marker)
    )
    suffix = extract_between(
        suffix_marker, F.when(form == "psm", middle_marker).otherwise(prefix_marker)
    )
    return F.when(form == "plain", text).otherwise(
        F.concat(prefix, F.split_part(text, middle_marker, F.lit(2)), suffix)
    )
