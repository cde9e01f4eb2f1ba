import json
import os
import random
import string
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import settings_of
from tillcast.llm import tokens
from tillcast.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    assign_pieces_to_sequences,
    plan_best_fit,
)
from tillcast.llm.tokens import ID_TYPE, Encoder


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def as_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, ID_TYPE).tolist()


def assert_matches_full_text_encoding(
    tokenizer: Tokenizer, *batches: list[str]
) -> None:
    encoder = Encoder(tokenizer.to_str(), word_cache={})
    for texts in batches:
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            list(map(as_ids, encoder.encode(pa.array(texts, pa.string())))) == expected
        )


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in bin_loads if load + length <= capacity]
        if candidate_loads:
            bin_loads.remove(max(candidate_loads))
        bin_loads.append(max(candidate_loads, default=0) + length)
    return sorted(bin_loads)


def get_sequence_lengths(pieces) -> list[int]:
    """Return sorted token counts per sequence, asserting contiguous pieces and sequence IDs."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


def test_histogram_plan_matches_reference_best_fit():
    rng = random.Random(0)
    for _ in range(300):
        capacity = rng.randint(1, 40)
        lengths = rng.choices(
            rng.choices(range(1, capacity + 1), k=6), k=rng.randrange(80)
        )
        sequence_lengths = Counter()
        for slot_range in plan_best_fit(Counter(lengths), capacity):
            for slot in range(slot_range.slots):
                sequence_lengths[
                    slot_range.first_sequence + slot // slot_range.per_sequence
                ] += slot_range.length
        assert sorted(sequence_lengths.values()) == reference_best_fit(
            lengths, capacity
        )


def test_plan_size_is_bounded_for_trillions_of_pieces():
    rng = random.Random(0)
    counts = {length: rng.randrange(1, 10**10) for length in range(1, 2049)}
    plan = plan_best_fit(counts, 2048)
    assert (
        sum(slot_range.slots for slot_range in plan) == sum(counts.values())
        and len(plan) < 20_000
    )
    with pytest.raises(ValueError):
        plan_best_fit({2049: 1}, 2048)


def test_per_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_BYTES", 20_000)
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    fragments = [
        *filter(None, EDGE_CASE_TEXTS[:5]),
        *EDGE_CASE_TEXTS[6],
        *"  '.Σ9 ",
        "'s",
        "<|endoftext|>",
    ]
    encoder = Encoder(Path(tokenizer_file()).read_text(encoding="utf-8"), word_cache={})
    for extra_text in ["", "", "", *EDGE_CASE_TEXTS[1:]]:
        texts = [
            extra_text,
            *("".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(200)),
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert list(map(as_ids, encoder.encode(pa.array(texts)))) == expected


def test_plain_words_bypass_full_tokenizer_regardless_of_case_or_trailing_punctuation(
    monkeypatch,
):
    encoder = Encoder(Path(tokenizer_file()).read_text(encoding="utf-8"), word_cache={})
    fallback_words = []
    original_encode = encoder._encode_words
    monkeypatch.setattr(
        encoder,
        "_encode_words",
        lambda words: fallback_words.extend(words) or original_encode(words),
    )
    for _ in range(2):
        encoder.encode(pa.array(["word Word WORD, word, École école?! Слово it's"]))
    assert sorted(fallback_words) == [",", "?!", "it's"]


def test_lookup_does_not_copy_word_cache():
    encoder = Encoder(Path(tokenizer_file()).read_text(encoding="utf-8"), word_cache={})
    encoder.encode(pa.array([random_text(random.Random(0), 20_000, vocabulary=10**9)]))
    allocated_before = pa.default_memory_pool().total_bytes_allocated()
    encoder.encode(pa.array(["three more words"]))
    assert pa.default_memory_pool().total_bytes_allocated() - allocated_before < 100_000


def test_word_splitting_preserves_token_ids():
    rng = random.Random(0)
    chars = list(map(chr, range(0x500)))
    word_variants = [
        f"{c} {c}{c}. A{c} a{c}, {c}a' {c}'s a.{c} {c}\u030c!" for c in chars
    ]
    fragments = [
        *string.punctuation,
        *"aJsSİΣßЙ  ",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "\u0338",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)
    ]
    assert_matches_full_text_encoding(
        Tokenizer.from_file(tokenizer_file()), word_variants, random_texts, [], [""]
    )


@pytest.mark.parametrize("change", ["cased", "unsplit", "added word", "missing token"])
def test_per_word_encoding_respects_tokenizer_config(change):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    if change == "cased":
        tokenizer.normalizer = normalizers.NFC()
    elif change == "unsplit":
        tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    elif change == "added word":
        tokenizer.add_special_tokens(["Stop!"])
    else:
        config = json.loads(tokenizer.to_str())
        config["model"] |= {"vocab": {"s": 0, "t": 1, "o": 2, "p</w>": 3}, "merges": []}
        tokenizer = Tokenizer.from_str(json.dumps(config))
    assert_matches_full_text_encoding(
        tokenizer, ["Stop! stop! STOP so, Nonstop. École", "to stop"]
    )


@pytest.mark.parametrize("colliding", [False, True])
def test_full_cache_and_hash_collisions_do_not_change_token_ids(monkeypatch, colliding):
    monkeypatch.setattr(tokens, "_CACHED_BYTES", 2000)
    if colliding:
        monkeypatch.setattr(
            tokens, "hash_all", lambda words: np.zeros(len(words), np.uint64)
        )
    rng = random.Random(0)
    sizes = rng.choices([5, 40, 2000], k=100)
    batches = [["".join(rng.choices("abÉ,1  ", k=size))] for size in sizes]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert_matches_full_text_encoding(
        tokenizer, *batches, ["ab" * 5000, "a b"], *batches
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", 1), ("byte_bpe_50k.json", 0)]
)
def test_document_tokens_round_trip_through_packed_sequences(name, by_word):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, random_text(rng, 5000)]
    rows = list(
        enumerate(texts + [random_text(rng, rng.randrange(20)) for _ in range(100)])
    )
    rows += [(None, "no id"), rows[-1], rows[-1]]
    docs = with_conflicting_columns(create_documents_df(rows), "length")
    pieces_df = tokenize_and_split(
        docs, tokenizer_file(name), end_id=0, capacity=64, by_word=by_word
    )
    packed_df = assign_pieces_to_sequences(
        with_conflicting_columns(pieces_df, "offset"), capacity=64
    )
    assert_conflicting_columns_preserved(packed_df)

    sequences = {
        row.sequence_id: as_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, start // 64, start, *ids[start : start + 64])
            for start in range(0, len(ids), 64)
        )
    assert expected == Counter(
        (*row[:3], *sequences[row.sequence_id][row.offset :][: row.length])
        for row in packed_rows
    )
    assert get_sequence_lengths(packed_rows) == reference_best_fit(
        [row.length for row in packed_rows], 64
    )


def test_heavily_duplicated_piece_is_distributed_across_tasks(spark):
    pieces_df = spark.range(8000).selectExpr(
        "7L AS doc_id", "0 AS piece", "5L AS length"
    )
    with settings_of(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        packed_rows = (
            assign_pieces_to_sequences(pieces_df, 21)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert get_sequence_lengths(packed_rows) == [20] * 2000
    assert max(Counter(row.task for row in packed_rows).values()) < 2400


def test_empty_input_produces_no_sequences():
    packed_df = assign_pieces_to_sequences(
        tokenize_and_split(create_documents_df([]), tokenizer_file(), end_id=0)
    )
    assert assemble_sequences(packed_df).collect() == []
