"""Best-fit packing of documents into training sequences, planned on a histogram of lengths.

Pieces of equal length are interchangeable, so best-fit decreasing needs only one count per length,
regardless of corpus size. The plan allocates ranges of slots to each length, and pieces are
assigned to slots by joining on their length and their rank within that length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
)

from tillcast.llm.batches import split_batches
from tillcast.llm.frames import (
    carried,
    rank_within_group,
    store,
    hash_to_uniform,
    restore_columns,
    sanitize_text,
    prefix_columns,
)
from tillcast.llm.tokens import ID_TYPE, Encoder
from tillcast.sources.tables import create_summary_table

MAX_SEQUENCE_LENGTH = 2048

# Larger batches need fewer distinct-word lookups per byte of text.
_SLICE_BYTES = 1 << 21
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLOTS_SCHEMA = """
    slot_length bigint, first_rank bigint, slots bigint,
    first_sequence bigint, per_sequence bigint, first_offset bigint
"""


class SlotRange(NamedTuple):
    """Slots for equal-length pieces, at the same contiguous offsets in consecutive sequences."""

    length: int
    first_rank: int
    slots: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Build a best-fit decreasing packing plan from piece counts by length.

    Identically filled sequences are tracked as one range. Each length splits at most one range,
    so the size of the plan depends on the capacity and not on the counts.
    """
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"Pieces must have 1 to {capacity} tokens")
    plan = []
    # Ranges are (free tokens, first sequence, sequence count), fullest first. Starting with one
    # empty sequence per piece guarantees that every piece fits.
    ranges = [(capacity, 0, sum(counts.values()))]
    for length in sorted(counts, reverse=True):
        num_assigned = 0
        while remaining := counts[length] - num_assigned:
            free_tokens, first_seq, num_available = ranges.pop(
                bisect_left(ranges, (length,))
            )
            # The best-fit sequence remains the best fit until it has no room for this length.
            per_seq = min(free_tokens // length, remaining)
            num_used = min(num_available, remaining // per_seq)
            plan.append(
                SlotRange(
                    length,
                    num_assigned,
                    num_used * per_seq,
                    first_seq,
                    per_seq,
                    capacity - free_tokens,
                )
            )
            num_assigned += num_used * per_seq
            insort(ranges, (free_tokens - per_seq * length, first_seq, num_used))
            if num_used < num_available:
                insort(
                    ranges,
                    (free_tokens, first_seq + num_used, num_available - num_used),
                )
    return plan


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
    by_word: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    Each output row has the ``doc_id``, a zero-based ``piece`` index, its ``start`` offset in the
    document, its ``length`` and its ``ids`` as little-endian unsigned 32-bit integers. All but a
    document's last piece fill a sequence. Null or empty text yields one piece containing only
    ``end_id``. Rows with null or duplicate ids are processed too.

    The tokenizer file is read on the driver and broadcast to the executors. Set ``by_word`` for a
    tokenizer that drops whitespace, to encode each distinct word only once.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    # Each Python worker reuses its own copy of a broadcast value across tasks.
    word_cache = sc.broadcast({} if by_word else None)
    token_bytes = ID_TYPE.itemsize
    eos_suffix = end_id.to_bytes(token_bytes, "little")
    piece_bytes = capacity * token_bytes
    arrow_types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json.value, word_cache.value)
        for batch in split_batches(batches, _SLICE_BYTES):
            pieces = []
            encoded = encoder.encode(batch["text"])
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), encoded, strict=True
            ):
                token_ids += eos_suffix
                for index, offset in enumerate(range(0, len(token_ids), piece_bytes)):
                    piece = token_ids[offset : offset + piece_bytes]
                    pieces.append(
                        (
                            doc_id,
                            index,
                            offset // token_bytes,
                            len(piece) // token_bytes,
                            piece,
                        )
                    )
            columns = list(map(pa.array, zip(*pieces, strict=True), arrow_types))
            yield pa.record_batch(
                columns, names=["doc_id", "piece", "start", "length", "ids"]
            )

    doc_id = col(id_col).cast("bigint").alias("doc_id")
    return docs.select(doc_id, sanitize_text(text_col).alias("text")).mapInArrow(
        tokenize_partition, _PIECES_SCHEMA
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Add each piece's ``sequence_id`` and token ``offset``, both zero-based and without gaps.

    Requires the ``doc_id``, ``piece`` and ``length`` columns and preserves all input columns.
    Equal-length pieces are ranked by hash, across multiple tasks for common lengths. Duplicate
    pieces get separate slots, and the hash is salted so they do not cluster in one sequence.
    """
    spark = pieces.sparkSession
    sort_key = hash_to_uniform("doc_id", "piece", monotonically_increasing_id())
    materialized_df = store(
        prefix_columns(pieces, length=col("length").cast("int"), draw=sort_key)
    )
    counts = dict(materialized_df.groupBy("length").count().collect())
    plan_df = create_summary_table(
        spark, plan_best_fit(counts, capacity), _SLOTS_SCHEMA
    )

    tiebreakers = [carried("doc_id"), carried("piece")]
    ranked_df = rank_within_group(
        materialized_df, "length", counts, col("draw"), tiebreakers
    )
    slot = col("rank") - col("first_rank")
    join_condition = (
        (col("length") == col("slot_length")) & (slot >= 0) & (slot < col("slots"))
    )
    sequence_id = col("first_sequence") + call_function(
        "div", slot, col("per_sequence")
    )
    offset = col("first_offset") + slot % col("per_sequence") * col("length")
    assigned_df = ranked_df.join(broadcast(plan_df), join_condition)
    assigned_df = assigned_df.withColumns(
        {"sequence_id": sequence_id, "offset": offset}
    )
    return restore_columns(assigned_df, "sequence_id", "offset")


def assemble_sequences(assigned_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences_df = assigned_df.groupBy("sequence_id").agg(sorted_pieces)
    return sequences_df.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
