"""Built-in expressions for positions in long texts, where the obvious ones take quadratic time."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundarium.functions.binding import let

_BLOCK_SIZE = 256
_BYTE_ORDER_MARK = "﻿".encode("utf-32-be")


def _running_totals_from(start: Column, values: Column) -> Column:
    """``start``, and then the total after each value. Every step copies the totals so far."""
    return F.aggregate(
        values,
        F.array(start),
        lambda totals, value: F.array_append(totals, F.element_at(totals, -1) + value),
    )


def running_totals(values: Column) -> Column:
    """The total after each element of an array of integers, added up block by block."""
    zero = F.lit(0).cast("long")

    def in_blocks(bound: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(bound) + 1, F.lit(_BLOCK_SIZE))
        return F.transform(firsts, lambda at: F.slice(bound, at, _BLOCK_SIZE))

    def add_up(blocks: Column) -> Column:
        sums = F.transform(
            blocks,
            lambda block: F.aggregate(block, zero, lambda total, value: total + value),
        )
        starts = F.slice(_running_totals_from(zero, sums), 1, F.size(blocks))
        totals = F.zip_with(
            starts,
            blocks,
            lambda start, block: F.slice(
                _running_totals_from(start, block), 2, _BLOCK_SIZE
            ),
        )
        return F.flatten(totals)

    return let(let(values, in_blocks), add_up)


def with_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Hand ``body`` a function that cuts ``text[start:end]``, in code points from 0, without reading what lies before.

    ``substring`` walks through UTF-8 from the beginning each time, so the text is held as UTF-32.
    """

    def given(wide: Column) -> Column:
        def cut(start: Column, end: Column) -> Column:
            part = F.substring(
                wide, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            # The decoder drops one leading mark, which must not be a character of the text.
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), part), "UTF-32")

        return body(cut)

    return let(F.encode(text, "UTF-32"), given)
