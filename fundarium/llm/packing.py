"""Pack tokenized documents into training sequences using non-negative least squares on their lengths.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundarium.llm.columns import broadcast_model
from fundarium.llm.recipes import Slot, plan_slots
from fundarium.llm.texts import sizes_to_offsets, to_binary_array, iter_text_batches
from fundarium.llm.tokenizing import Encoder, read_tokenizer_json
from fundarium.operators.joins import broadcast_if_few
from fundarium.sources.scratch import Scratch

_ID_BYTES = 4
_SLICE_BYTES = 2 << 20
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, block long, rank long, token_ids binary"
_SLOT_SCHEMA = "length long, first_rank long, count long, position long, stride long, placed_by string"


def _rank_within_length(lengths: np.ndarray, seen_counts: np.ndarray) -> np.ndarray:
    """Rank pieces within each length, continuing from ``seen_counts``, which is updated in place."""
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=len(seen_counts))
    ranks = np.empty_like(lengths)
    ranks[order] = (
        np.arange(len(lengths))
        + (seen_counts - sizes_to_offsets(counts)[:-1])[lengths[order]]
    )
    seen_counts += counts
    return ranks


def _tokenize_and_split(
    documents: DataFrame, tokenizer_file: str, window: int, end_id: int
) -> DataFrame:
    """Tokenize each document and split it into full-window pieces plus a remainder.

    ``block`` is the partition id, and ``rank`` numbers the pieces of each length within a partition.
    """
    tokenizer_broadcast = broadcast_model(
        documents, read_tokenizer_json(tokenizer_file)
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast.value)
        seen_counts = np.zeros(window + 1, np.int64)
        for batch in batches:
            row_offset = 0
            for texts in iter_text_batches(batch["text"], _SLICE_BYTES):
                ids, offsets = encoder.encode(texts)
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
                doc_lengths = np.diff(offsets) + 1
                piece_counts = -(-doc_lengths // window)
                doc_indices = np.repeat(np.arange(len(texts)), piece_counts)
                starts = (
                    np.arange(len(doc_indices))
                    - sizes_to_offsets(piece_counts)[doc_indices]
                ) * window
                lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(row_offset + doc_indices),
                        "start": starts,
                        "length": lengths,
                        "doc_tokens": doc_lengths[doc_indices],
                        "block": np.full(
                            len(doc_indices), TaskContext.get().partitionId()
                        ),
                        "rank": _rank_within_length(lengths, seen_counts),
                        "token_ids": to_binary_array(
                            ids, sizes_to_offsets(lengths)
                        ).cast(pa.binary()),
                    }
                )
                row_offset += len(texts)

    return documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def _count_pieces_per_block(pieces: DataFrame) -> DataFrame:
    """Count ``pieces`` per block and length, with the total for that length in preceding blocks as ``earlier``."""
    counts = pieces.groupBy("block", "length").agg(F.count("*").alias("pieces"))
    running_total = F.sum("pieces").over(Window.partitionBy("length").orderBy("block"))
    return counts.withColumn("earlier", running_total - F.col("pieces"))


def _build_slot_table(counts: DataFrame, window: int, max_padding: int) -> DataFrame:
    """Build the packing plan from the global length histogram. The size of both is bounded by the window."""
    histogram = np.zeros(window + 1, np.int64)
    for length, piece_count in counts.groupBy("length").sum("pieces").collect():
        histogram[length] = piece_count
    slots = plan_slots(histogram, max_padding)
    table = pa.table(
        {name: [getattr(slot, name) for slot in slots] for name in Slot._fields}
    )
    return counts.sparkSession.createDataFrame(table, _SLOT_SCHEMA)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    window: int = 1024,
    end_id: int = 0,
    max_padding: int = 16,
) -> DataFrame:
    """Tokenize ``documents`` (doc_id, text) and assign each piece to a sequence of ``window`` tokens.

    Each document is terminated with ``end_id`` and split into full-window pieces plus a remainder.
    ``recipes.plan_slots`` packs the remainders based on their length histogram. A remainder is split
    again only if its sequence would otherwise need more than ``max_padding`` padding tokens; only
    the last sequence may exceed that limit. Tokens are written once and, for up to about a thousand
    input partitions, not shuffled. Which pieces share a sequence depends on the input partitioning.

    Returns one row per piece: doc_id, ``start`` (token offset in the document), length, doc_tokens,
    sequence_id (consecutive from 0), ``offset`` in the sequence, placed_by and token_ids.

    A null or empty text yields only ``end_id``, and a long text yields multiple pieces. Every row is
    treated as a separate document, including duplicates and rows with a null id. Other columns are
    ignored, and empty input returns no rows.
    """
    scratch = Scratch(documents.sparkSession)
    pieces = scratch.keep(
        _tokenize_and_split(documents, tokenizer_file, window, end_id)
    )
    counts = scratch.keep(_count_pieces_per_block(pieces))
    slots = F.broadcast(_build_slot_table(counts, window, max_padding))

    index_in_slot = F.col("earlier") + F.col("rank") - F.col("first_rank")
    assigned_df = pieces.join(broadcast_if_few(counts), ["block", "length"]).join(
        slots, "length"
    )
    assigned_df = assigned_df.filter(
        (index_in_slot >= 0) & (index_in_slot < F.col("count"))
    )
    assigned_df = assigned_df.withColumn(
        "position", F.col("position") + index_in_slot * F.col("stride")
    )

    length = F.col("length")
    skipped = F.col("skipped")
    capacity = window - F.col("position") % window
    split_df = assigned_df.withColumn(
        "skipped",
        F.explode(
            F.array_compact(F.array(F.lit(0), F.when(capacity < length, capacity)))
        ),
    )
    offset = (F.col("position") + skipped) % window
    split_length = F.least(length - skipped, window - offset)
    first_byte = (_ID_BYTES * skipped + 1).cast("int")
    byte_count = (_ID_BYTES * split_length).cast("int")
    return split_df.select(
        "doc_id",
        (F.col("start") + skipped).alias("start"),
        split_length.alias("length"),
        "doc_tokens",
        F.expr(f"(position + skipped) div {window}").alias("sequence_id"),
        offset.alias("offset"),
        "placed_by",
        F.substring("token_ids", first_byte, byte_count).alias("token_ids"),
    )


def _build_padding(n_tokens: Column, window: int, pad_id: int) -> Column:
    pad_length = F.when(F.bit_count(n_tokens) == 1, 0).otherwise(window - n_tokens)
    return F.substring(
        F.lit(pad_id.to_bytes(_ID_BYTES, "little") * window),
        1,
        (_ID_BYTES * pad_length).cast("int"),
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate the output of ``pack_documents`` into sequences. Full-window pieces skip the shuffle.

    Returns one row per sequence: sequence_id; the ordered doc_ids, starts and lengths of its pieces,
    from which attention masks can be derived; n_tokens; and token_ids. The token ids are padded to
    the window unless n_tokens is a power of two, in which case they can be batched without padding.

    Null document ids are preserved in doc_ids, and duplicate documents appear once for each time they
    were packed. Offsets are unique within a sequence, and no row exceeds the window regardless of
    document length. Other columns are ignored, and empty input returns no rows.
    """
    piece = F.struct("offset", "doc_id", "start", "length", "token_ids")
    is_full_window = F.col("placed_by") == "whole"
    full_window_df = pieces.filter(is_full_window).select(
        "sequence_id", F.array(piece).alias("pieces")
    )
    packed_df = (
        pieces.filter(~is_full_window)
        .groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
    )

    last_piece = F.element_at("pieces", -1)
    n_tokens = last_piece["offset"] + last_piece["length"]
    tokens = F.aggregate(
        "pieces", F.lit(b""), lambda acc, x: F.concat(acc, x["token_ids"])
    )
    return full_window_df.unionByName(packed_df).select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.start").alias("starts"),
        F.col("pieces.length").alias("lengths"),
        n_tokens.alias("n_tokens"),
        F.concat(tokens, _build_padding(n_tokens, window, pad_id)).alias("token_ids"),
    )
