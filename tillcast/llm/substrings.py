"""Exact substring deduplication: use recompression to remove passages seen in earlier documents.

1. Recompress every text and shuffle its anchor symbols to find the shared ones.
2. Extract the passages around shared symbols from their documents.
3. Group occurrences by symbol, along with the words of the windows they anchor. Windows are
   compared byte for byte, so a hash collision adds work but never causes a false match.
4. Remove the verified duplicates from their documents.

Hot symbols are salted across tasks to handle skew. The remaining candidates are then compared in
a second pass keyed by window text, to which each partition contributes only the occurrences from
its earliest document for that window.

A word span is packed into one integer: the start in the high 32 bits and the end in the low 32.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, when

from tillcast.llm.batches import (
    to_utf8_bytes,
    hash_all,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    runs,
    split_batches,
)
from tillcast.llm.frames import get_shuffle_partitions, store, sanitize_text
from tillcast.llm.recompression import compute_window_anchors
from tillcast.operators.skew import hot_keys
from tillcast.sources.files import temporary_folder

WINDOW = 13

Batches = Iterator[pa.RecordBatch]

# The hash distinguishes different texts that have the same id.
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_EXCERPT_SCHEMA = "doc_id bigint, text_hash int, span bigint, text binary"
_REMOVED_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_RESULT_SCHEMA = """
    doc_id bigint, text string, n_words bigint, n_removed bigint,
    removed array<struct<start: int, end: int>>
"""
_SLICE_BYTES = 1 << 18


def _pack_span(start, end):
    return start << 32 | end


def _unpack_span(span):
    return span >> 32, span & 0xFFFFFFFF


def _merged(spans: list[int] | None) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent packed spans into sorted (start, end) intervals."""
    intervals = []
    for start, end in map(_unpack_span, sorted(spans or ())):
        if intervals and start <= intervals[-1][1]:
            start, prev_end = intervals.pop()
            end = max(end, prev_end)
        intervals.append((start, end))
    return intervals


def _span_lists(batch: pa.RecordBatch) -> list[list[int] | None]:
    span_arrays = batch["spans"].to_numpy(zero_copy_only=False)
    return [None if spans is None else spans.tolist() for spans in span_arrays]


def _extract_phrases(
    excerpts: list[bytes], starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    """Extract word ranges from single-spaced excerpts, indexing words across all excerpts."""
    joined = b" ".join([*excerpts, b""])
    word_offsets = np.append(
        0, np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" ")) + 1
    )
    slices = map(
        slice, word_offsets[starts].tolist(), (word_offsets[ends] - 1).tolist()
    )
    return list(map(joined.__getitem__, slices))


def _build_excerpt_batch(
    batch: pa.RecordBatch, row_indices, spans, texts: list[bytes | None]
) -> pa.RecordBatch:
    doc_keys = batch.select(_DOCUMENT_KEY).take(pa.array(row_indices, pa.int64()))
    with_spans = doc_keys.append_column("span", pa.array(spans, pa.int64()))
    return with_spans.append_column("text", pa.array(texts, pa.binary()))


class _AnchoredSpans(NamedTuple):
    """Word spans covered by runs of consecutive windows that share an anchor."""

    symbols: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words_before_row: np.ndarray


def _find_anchored_spans(texts: list[bytes], window: int) -> _AnchoredSpans:
    word_hashes = [hash_all(text.split()) for text in texts]
    lengths = np.array([len(hashes) for hashes in word_hashes])
    window_counts = np.maximum(lengths - window + 1, 0)
    row_starts = lengths_to_offsets(lengths)[:-1]
    window_starts = concat_ranges(row_starts, window_counts)
    row_indices = list_parent_indices(window_counts)
    symbols = compute_window_anchors(
        np.concatenate(word_hashes), window_starts, window
    ).view(np.int64)
    run_starts, run_lengths = runs(symbols, row_indices)
    row_offsets = row_starts[row_indices[run_starts]]
    span_starts = window_starts[run_starts] - row_offsets
    return _AnchoredSpans(
        symbols[run_starts],
        row_indices[run_starts],
        span_starts,
        span_starts + run_lengths - 1 + window,
        row_offsets,
    )


def _extract_anchors(batches: Batches, window: int) -> Batches:
    for batch in split_batches(batches, _SLICE_BYTES):
        anchors = _find_anchored_spans(to_utf8_bytes(batch["text"]), window)
        doc_ids = batch["doc_id"].take(anchors.rows)
        spans = _pack_span(anchors.starts, anchors.ends)
        yield pa.record_batch(
            {"symbol": anchors.symbols, "doc_id": doc_ids, "span": spans}
        )


def _extract_passages(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        row_indices, spans, passages = [], [], []
        for row_index, text, candidate_spans in zip(
            count(), to_utf8_bytes(batch["text"]), _span_lists(batch)
        ):
            words = text.split()
            for start, end in _merged(candidate_spans):
                # Rows with the same id share candidate spans, which may overrun a shorter text.
                if passage := words[start:end]:
                    row_indices.append(row_index)
                    spans.append(_pack_span(start, start + len(passage)))
                    passages.append(b" ".join(passage))
        yield _build_excerpt_batch(batch, row_indices, spans, passages)


def _extract_occurrences(batches: Batches, window: int) -> Batches:
    """Yield each anchor occurrence in the passages, with the words that its windows cover."""
    for batch in split_batches(batches, _SLICE_BYTES):
        passages = to_utf8_bytes(batch["text"])
        symbols, row_indices, starts, ends, row_offsets = _find_anchored_spans(
            passages, window
        )
        passage_starts, _ = _unpack_span(batch["span"].to_numpy()[row_indices])
        phrases = _extract_phrases(passages, row_offsets + starts, row_offsets + ends)
        excerpts = _build_excerpt_batch(
            batch,
            row_indices,
            _pack_span(passage_starts + starts, passage_starts + ends),
            phrases,
        )
        yield excerpts.append_column("symbol", pa.array(symbols))


def _compare_occurrences(batches: Batches, window: int) -> Batches:
    """Find duplicate windows among occurrences sorted by symbol.

    Confirmed duplicates are emitted with a null text. A window emitted with its text is
    unresolved: it is the earliest in this batch, but its symbol may have more occurrences in
    another batch or task.
    """
    for batch in split_batches(batches):
        starts, ends = _unpack_span(batch["span"].to_numpy())
        window_counts = ends - starts - window + 1
        row_indices = list_parent_indices(window_counts)
        positions = concat_ranges(starts, window_counts)
        window_starts = concat_ranges(
            lengths_to_offsets(ends - starts)[:-1], window_counts
        )
        phrases = _extract_phrases(
            to_utf8_bytes(batch["text"]), window_starts, window_starts + window
        )
        phrase_ids = np.fromiter(
            map({}.setdefault, phrases, count()), np.int64, len(phrases)
        )

        doc_ids = batch["doc_id"].to_numpy()[row_indices]
        min_doc_ids = doc_ids.copy()
        np.minimum.at(min_doc_ids, phrase_ids, doc_ids)
        is_duplicate = doc_ids > min_doc_ids[phrase_ids]
        run_starts, run_lengths = runs(row_indices, is_duplicate)
        run_starts, run_lengths = (
            run_starts[is_duplicate[run_starts]],
            run_lengths[is_duplicate[run_starts]],
        )
        spans = _pack_span(
            positions[run_starts], positions[run_starts] + run_lengths - 1 + window
        )
        yield _build_excerpt_batch(
            batch, row_indices[run_starts], spans, [None] * len(run_starts)
        )

        symbols = batch["symbol"].to_numpy()
        is_partial = (batch["lane"].to_numpy() > 0) | np.isin(symbols, symbols[[0, -1]])
        unresolved = np.flatnonzero(is_partial[row_indices] & ~is_duplicate)
        spans = _pack_span(positions[unresolved], positions[unresolved] + window)
        yield _build_excerpt_batch(
            batch,
            row_indices[unresolved],
            spans,
            [phrases[index] for index in unresolved],
        )


def _remove_spans(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        removed = [_merged(spans) for spans in _span_lists(batch)]
        texts, n_words, n_removed = [], [], []
        for text, intervals in zip(to_utf8_bytes(batch["text"]), removed, strict=True):
            words = text.split()
            retained_words = []
            prev_end = 0
            for start, end in [*intervals, (len(words), 0)]:
                retained_words += words[prev_end:start]
                prev_end = end
            texts.append(b" ".join(retained_words))
            n_words.append(len(words))
            n_removed.append(len(words) - len(retained_words))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(texts, pa.string()),
                "n_words": n_words,
                "n_removed": n_removed,
                "removed": pa.array(removed, _REMOVED_TYPE),
            }
        )


def _collect_spans_by(df: DataFrame, *key_cols: str) -> DataFrame:
    # Each task sees few spans per document, so map-side aggregation would not reduce the shuffle.
    return (
        df.repartition(*key_cols)
        .groupBy(*key_cols)
        .agg(collect_set("span").alias("spans"))
    )


def _hot_anchor_salt(anchors_df: DataFrame) -> Column:
    """Return a positive salt that spreads the occurrences of hot symbols, and 0 for the rest."""
    num_salts = lit(get_shuffle_partitions(anchors_df.sparkSession))
    is_hot = col("symbol").isin(list(hot_keys(anchors_df, "symbol")))
    return when(is_hot, 1 + pmod(F.hash("doc_id", "span"), num_salts)).otherwise(0)


def _filter_shared_anchors(anchors_df: DataFrame) -> DataFrame:
    """Keep the occurrences of symbols that are hot or appear in multiple documents."""
    window_spec = Window.partitionBy("symbol", "lane")
    in_multiple_docs = F.min("doc_id").over(window_spec) < F.max("doc_id").over(
        window_spec
    )
    flagged_df = anchors_df.select(
        "doc_id", "span", (in_multiple_docs | (col("lane") > 0)).alias("shared")
    )
    return flagged_df.filter("shared").drop("shared")


def _find_duplicate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return, per document, the ``spans`` of windows also found in a document with a smaller id."""
    with temporary_folder(texts.sparkSession, "substrings") as folder:
        with temporary_folder(texts.sparkSession, "symbols") as symbol_folder:
            schema = "symbol bigint, doc_id bigint, span bigint"
            anchors_df = texts.drop("text_hash").mapInArrow(
                partial(_extract_anchors, window=window), schema
            )
            anchors_df = store(anchors_df, symbol_folder)
            salt = _hot_anchor_salt(anchors_df)
            candidates_df = store(
                _collect_spans_by(
                    _filter_shared_anchors(anchors_df.withColumn("lane", salt)),
                    "doc_id",
                ),
                folder,
            )

        passages_df = store(
            texts.join(candidates_df, "doc_id").mapInArrow(
                _extract_passages, _EXCERPT_SCHEMA
            ),
            folder,
        )
        schema = f"{_EXCERPT_SCHEMA}, symbol bigint"
        occurrences_df = passages_df.mapInArrow(
            partial(_extract_occurrences, window=window), schema
        )
        partitioned_df = occurrences_df.withColumn("lane", salt).repartition(
            "symbol", "lane"
        )
        compared_df = partitioned_df.sortWithinPartitions("symbol").mapInArrow(
            partial(_compare_occurrences, window=window), _EXCERPT_SCHEMA
        )
        compared_df = store(compared_df, folder)

        min_doc_id = F.min("doc_id").over(Window.partitionBy("text"))
        unresolved_df = compared_df.filter("text IS NOT NULL").withColumn(
            "earliest", min_doc_id
        )
        second_pass_duplicates_df = unresolved_df.filter("doc_id > earliest").drop(
            "earliest"
        )
        duplicates_df = (
            compared_df.filter("text IS NULL")
            .unionByName(second_pass_duplicates_df)
            .drop("text")
        )
        return store(_collect_spans_by(duplicates_df, *_DOCUMENT_KEY))


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization, and windows are matched
    against the original input. Each output row has ``doc_id``, ``text`` (the remaining words joined
    by single spaces), ``n_words``, ``n_removed`` and ``removed`` (end-exclusive word ranges).

    A null text is treated as empty. Duplicates within a document, or between rows with the same
    id, are kept. Rows with a null id are excluded from matching and keep all their words.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    doc_id = col(id_col).cast("bigint").alias("doc_id")
    texts = docs.select(doc_id, sanitize_text(text_col).alias("text"))
    texts = texts.withColumn("text_hash", F.hash("text"))
    duplicates_df = _find_duplicate_spans(texts.filter("doc_id IS NOT NULL"), window)
    joined_df = texts.filter("doc_id IS NOT NULL").join(
        duplicates_df, _DOCUMENT_KEY, "left"
    )
    all_docs_df = joined_df.unionByName(
        texts.filter("doc_id IS NULL"), allowMissingColumns=True
    )
    return all_docs_df.mapInArrow(_remove_spans, _RESULT_SCHEMA)
