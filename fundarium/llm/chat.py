"""Formatting conversations for training, with a loss mask, in built-in expressions only.

Adjacent turns of one role are merged into a *block*. By default two user turns and an answer read::

    <|im_start|>user<|im_sep|>Hi.<|im_turn|>Anyone there?<|im_end|><|im_start|>assistant<|im_sep|>Yes.<|im_end|>
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundarium.functions.binding import let
from fundarium.llm.expressions import running_totals, with_slicer
from fundarium.operators.joins import broadcast_if_few
from fundarium.operators.numbering import with_preceding_sum
from fundarium.sources.scratch import Scratch

_MAX_TURN_NUMBER = (1 << 63) - 1


@dataclass(frozen=True)
class ChatTemplate:
    """The markers around and within a block, further ``reserved`` strings, and the role whose texts are learned.

    All are control strings: two or more characters, no backslash, and none overlapping another.
    """

    block_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_break: str = "<|im_turn|>"
    block_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    learned_role: str = "assistant"

    def escape(self, text: Column) -> Column:
        """Put a backslash after each backslash, and after the first character of each control string."""
        controls = (
            self.block_start,
            self.role_end,
            self.turn_break,
            self.block_end,
            *self.reserved,
        )
        firsts = re.escape(
            "".join(sorted({"\\", *(control[0] for control in controls)}))
        )
        rests = "|".join(
            f"(?<={re.escape(control[0])})(?={re.escape(control[1:])})"
            for control in ("\\", *controls)
        )
        return F.regexp_replace(text, f"[{firsts}](?:{rests})", r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge sorted turns into blocks of a role and its texts.

    Every step of a fold copies what it has gathered, so it gathers where blocks end and not their texts.
    """

    def add(ends: Column, place: Column) -> Column:
        goes_on = turns[place - 1]["role"].eqNullSafe(F.get(turns, place)["role"])
        return F.when(goes_on, ends).otherwise(F.array_append(ends, place))

    def block(start: Column, end: Column) -> Column:
        return F.struct(
            turns[start]["role"].alias("role"),
            F.slice(turns, start + 1, end - start).text.alias("texts"),
        )

    def between(ends: Column) -> Column:
        return F.transform(
            F.slice(ends, 2, F.size(ends)), lambda end, number: block(ends[number], end)
        )

    return let(
        F.aggregate(F.sequence(F.lit(1), F.size(turns)), F.array(F.lit(0)), add),
        between,
    )


def _build_segments(blocks: Column, template: ChatTemplate) -> Column:
    """Each turn's escaped ``text`` with the markers ``before`` and ``after`` it, and whether it is ``learned``."""

    def of_block(block: Column, number: Column) -> Column:
        role, texts = block["role"], block["texts"]
        opens = ~((number == 0) & role.eqNullSafe(F.col("role_before")))
        closes = ~(
            (number == F.size(blocks) - 1) & role.eqNullSafe(F.col("role_after"))
        )
        header = F.concat(
            F.lit(template.block_start), template.escape(role), F.lit(template.role_end)
        )
        return F.transform(
            texts,
            lambda text, place: F.struct(
                F.when(opens & (place == 0), header)
                .otherwise(template.turn_break)
                .alias("before"),
                template.escape(text).alias("text"),
                F.when(closes & (place == F.size(texts) - 1), template.block_end)
                .otherwise("")
                .alias("after"),
                (role == template.learned_role).alias("learned"),
            ),
        )

    return F.flatten(F.transform(blocks, of_block))


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _render_segments(segments: Column) -> Column:
    """The ``text`` of the segments, and the ``loss_spans`` of those that are learned."""

    def learned_span(segment: Column, segment_end: Column) -> Column:
        end = segment_end - F.length(segment["after"])
        return F.when(segment["learned"], _span(end - F.length(segment["text"]), end))

    def put_together(strings: Column) -> Column:
        ends = running_totals(F.transform(strings, lambda string: F.length(string)))
        spans = F.array_compact(F.zip_with(segments, ends, learned_span))
        return F.struct(
            F.array_join(strings, "").alias("text"), spans.alias("loss_spans")
        )

    return let(
        F.transform(
            segments, lambda part: F.concat(part["before"], part["text"], part["after"])
        ),
        put_together,
    )


def _split_into_parts(turns: DataFrame, size: int) -> DataFrame:
    """Give each turn its ``part``, of at most ``size`` turns, and its number of ``copies`` there.

    A range of that many turn numbers is one part, unless ties crowd it. There, equal rows are counted
    and then cut into pieces by their rank, so that even the copies of one row are spread out.
    """
    scratch = Scratch(turns.sparkSession)
    order = ["turn", "role", "text"]
    said = turns.columns
    first_turn = (F.col("turn") - F.pmod("turn", F.lit(size))).alias("first_turn")
    turns = turns.withColumn("range", F.struct("conv_id", first_turn))
    crowded = broadcast_if_few(
        scratch.keep(turns.groupBy("range").count().filter(F.col("count") > size))
    )

    counted = turns.join(crowded, "range", "left_semi").groupBy(turns.columns).count()
    ranked = with_preceding_sum(
        counted, order, F.col("count"), "rank", scratch, within=["range"]
    )
    pieces = ranked.withColumn(
        "piece",
        F.expr(f"explode(sequence(rank div {size}, (rank + count - 1) div {size}))"),
    )
    copies = F.expr(
        f"int(least(rank + count, (piece + 1) * {size}) - greatest(rank, piece * {size}))"
    )

    def placed(rows: DataFrame, piece: Column, copies: Column) -> DataFrame:
        return rows.select(
            *said,
            F.struct(first_turn, piece.alias("piece")).alias("part"),
            copies.alias("copies"),
        )

    uncrowded = placed(
        turns.join(crowded, "range", "left_anti"), F.lit(0).cast("long"), F.lit(1)
    )
    return uncrowded.union(placed(pieces, F.col("piece"), copies))


def _get_boundary_roles(turns: DataFrame) -> DataFrame:
    """For the parts of conversations that have several: the roles of the turns just before and after."""
    order = F.struct("turn", "role")
    edges = turns.groupBy("conv_id", "part").agg(
        F.min(order)["role"].alias("first"), F.max(order)["role"].alias("last")
    )
    in_order = Window.partitionBy("conv_id").orderBy("part")
    before = F.lag("last").over(in_order)
    after = F.lead("first").over(in_order)
    neighbours = edges.select(
        "conv_id", "part", before.alias("role_before"), after.alias("role_after")
    )
    return neighbours.filter("role_before IS NOT NULL OR role_after IS NOT NULL")


def format_in_parts(
    rows: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_part: int = 256
) -> DataFrame:
    """Format ``rows`` (conv_id, turn, role, text), one output row per part of at most ``turns_per_part`` turns.

    No task has to gather a whole conversation, however long it is and however many of its turn
    numbers are equal or null. Its parts, joined in order, are exactly the formatted conversation: a
    block goes on from one part into the next.

    Returns conv_id, ``part`` (a struct by which the parts sort), ``is_whole`` (the conversation has
    no other part), n_turns, text, and ``loss_spans``: the start and exclusive end, in code points of
    the text, of each turn of the learned role.

    Every row is a turn, a repeated one too. Turns go by number, null last; ties go by role and then
    text. A null role or text is empty, and rows with a null id form one conversation. Other columns
    are ignored, and an empty table gives no rows.
    """
    turns = rows.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN_NUMBER)).alias("turn"),
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    turns = _split_into_parts(turns, turns_per_part)
    said = turns.select(
        "conv_id", "part", F.struct("turn", "role", "text", "copies").alias("said")
    )
    in_order = F.sort_array(F.collect_list("said"))
    parts = said.unionByName(
        _get_boundary_roles(turns), allowMissingColumns=True
    ).groupBy("conv_id", "part")
    parts = parts.agg(
        F.flatten(
            F.transform(in_order, lambda turn: F.array_repeat(turn, turn["copies"]))
        ).alias("turns"),
        F.max("role_before").alias("role_before"),
        F.max("role_after").alias("role_after"),
    )
    segments = let(
        let(F.col("turns"), _merge_adjacent_turns),
        lambda blocks: _build_segments(blocks, template),
    )
    return parts.select(
        "conv_id",
        "part",
        F.coalesce("role_before", "role_after").isNull().alias("is_whole"),
        F.size("turns").cast("long").alias("n_turns"),
        F.inline(F.array(let(segments, _render_segments))),
    )


def merge_parts(parts: DataFrame) -> DataFrame:
    """One row per conversation of ``format_in_parts``: conv_id, n_turns, text and loss_spans.

    Only conversations of several parts are shuffled again. Each must fit into one row.
    """

    def shifted(part: Column, start: Column) -> Column:
        return F.transform(
            part["loss_spans"],
            lambda span: _span(span["start"] + start, span["end"] + start),
        )

    in_order = F.sort_array(F.collect_list(F.struct("part", "text", "loss_spans")))
    gathered = (
        parts.filter("NOT is_whole")
        .groupBy("conv_id")
        .agg(F.sum("n_turns").alias("n_turns"), in_order.alias("parts"))
    )
    ends = running_totals(F.transform("parts", lambda part: F.length(part["text"])))
    starts = F.slice(F.array_prepend(ends, F.lit(0).cast("long")), 1, F.size("parts"))
    joined = gathered.select(
        "conv_id",
        "n_turns",
        F.array_join("parts.text", "").alias("text"),
        F.flatten(F.zip_with("parts", starts, shifted)).alias("loss_spans"),
    )
    return parts.filter("is_whole").select(joined.columns).union(joined)


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Undo the formatting of a whole conversation: its turns as an array of role and text."""

    def of_block(halves: Column) -> Column:
        role = template.unescape(halves[0]).alias("role")
        texts = F.split(halves[1], re.escape(template.turn_break))
        return F.transform(
            texts, lambda said: F.struct(role, template.unescape(said).alias("text"))
        )

    blocks = F.array_remove(
        F.split(
            text, f"{re.escape(template.block_start)}|{re.escape(template.block_end)}"
        ),
        "",
    )
    halves = F.transform(
        blocks, lambda block: F.split(block, re.escape(template.role_end))
    )
    return F.flatten(F.transform(halves, of_block))


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """All that lies under the loss mask, unescaped and with nothing between."""
    parts = with_slicer(
        text,
        lambda cut: F.transform(
            loss_spans, lambda span: cut(span["start"], span["end"])
        ),
    )
    return ChatTemplate.unescape(F.array_join(parts, ""))
