"""Encode texts as token ids using a tokenizer definition from the ``tokenizers`` library."""

import json
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit, Sequence

from tillcast.llm.batches import (
    to_utf8_bytes,
    hash_all,
    list_lengths,
    lengths_to_offsets,
    to_list_array,
)

# Token ids are stored in the binary format that training jobs memory-map.
ID_TYPE = np.dtype("<u4")

# Each Python worker's word cache holds about 700,000 words.
_CACHED_BYTES = 1 << 25
_WORDS_PER_CALL = 500
_SEPARATOR = "\x00"
_BYTE_LEVEL_SPACE = "Ġ"

# Latin, Greek and Cyrillic letters that remain a single character after NFC and lowercasing.
_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x180), *range(0x386, 0x3CF), *range(0x400, 0x460)])
    if letter.isalpha() and len(letter.lower()) == 1
)
# The pipeline of a case-insensitive tokenizer that encodes each run of letters independently.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, ID_TYPE)


def _split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split each word into its lowercased letters and its trailing punctuation.

    A word that does not fit this pattern yields an empty string and the unchanged word.
    """
    remainder = pc.utf8_ltrim(words, _LETTERS)
    is_splittable = pc.equal(pc.ascii_ltrim(remainder, string.punctuation), "")
    letters = pc.utf8_lower(pc.ascii_rtrim(words, string.punctuation))
    return pc.if_else(is_splittable, letters, ""), pc.if_else(
        is_splittable, remainder, words
    )


def _end_of_word_mask(tokenizer_json: str) -> np.ndarray | None:
    """Return a mask of end-of-word token ids, or None if encoding words in parts may be unsafe."""
    config = json.loads(tokenizer_json)
    suffix = config["model"].get("end_of_word_suffix")
    if not (
        suffix
        and (config.get("normalizer") or {}).get("normalizers") == _NORMALIZERS
        and (config.get("pre_tokenizer") or {}).get("pretokenizers") == _PRE_TOKENIZERS
        # Added tokens are matched first, so none may occur inside a word that gets split.
        and all(
            token["content"].lstrip(_LETTERS).lstrip(string.punctuation)
            and not token["normalized"]
            for token in config.get("added_tokens", [])
        )
    ):
        return None
    vocabulary = config["model"]["vocab"]
    is_end_of_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
    is_end_of_word[
        [token_id for token, token_id in vocabulary.items() if token.endswith(suffix)]
    ] = True
    return is_end_of_word


class _WordCache:
    """A cache of token ids by word, limited to ``size`` bytes, with constant-time access.

    Each word and then its ids are appended to one binary array, which is reset when full. A word
    hashes to two slots and evicts the older entry. Cache hits are verified byte for byte.
    """

    def __init__(self, size: int) -> None:
        self._slots = np.zeros(size // 20, np.int32)
        self._bounds = np.zeros(size // 20, np.int32)
        self._data = np.zeros(size - self._slots.nbytes - self._bounds.nbytes, np.uint8)
        # Free slots point to the first entry, a sentinel: the empty word with no ids.
        self._count = 2

    def find(self, words: pa.Array, hashes: np.ndarray) -> pa.Array:
        """Return each word's token ids, or null on a cache miss. The empty word is always a hit."""
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        cached_values = pa.Array.from_buffers(pa.binary(), self._count, buffers)
        value_indices = np.where(pc.binary_length(words).to_numpy() == 0, 1, 0)
        for key_indices in self._slots[self._slots_of(hashes)]:
            is_hit = pc.equal(cached_values.take(key_indices), words.cast(pa.binary()))
            value_indices = np.where(
                is_hit.to_numpy(zero_copy_only=False), key_indices + 1, value_indices
            )
        return cached_values.take(pa.array(value_indices, mask=value_indices == 0))

    def add(self, words: pa.Array, hashes: np.ndarray, ids: list[bytes]) -> None:
        """Cache the token ids of new words, up to as many as fit in an empty cache."""
        values = [b""] * (2 * len(words))
        values[::2], values[1::2] = to_utf8_bytes(words), ids
        offsets = lengths_to_offsets(
            np.fromiter(map(len, values), np.int64, len(values))
        )
        if self._room_for(offsets) < len(values):
            self._slots[:], self._count = 0, 2
        count = self._room_for(offsets)
        start = self._count
        offsets = offsets[: count + 1] + self._bounds[start]
        self._data[offsets[0] : offsets[-1]] = np.frombuffer(
            b"".join(values[:count]), np.uint8
        )
        self._bounds[start : start + count + 1] = offsets
        self._count += count
        slots_a, slots_b = self._slots_of(hashes[: count // 2])
        older_slots = np.where(
            self._slots[slots_a] <= self._slots[slots_b], slots_a, slots_b
        )
        self._slots[older_slots] = np.arange(start, self._count, 2)

    def _room_for(self, offsets: np.ndarray) -> int:
        """Count the values with these offsets that still fit, rounded down to whole pairs."""
        max_values = np.searchsorted(
            offsets[1:], len(self._data) - self._bounds[self._count], "right"
        )
        return min(int(max_values), len(self._bounds) - 1 - self._count) // 2 * 2

    def _slots_of(self, hashes: np.ndarray) -> np.ndarray:
        return np.stack([hashes, hashes >> 32]).astype(np.uint32) % len(self._slots)


class Encoder:
    """Encodes texts using a JSON tokenizer definition, without adding special tokens.

    Given a ``word_cache``, a dict that can be shared with later encoders, recently seen words are
    encoded only once. This is several times faster and gives the same ids if the tokenizer discards
    whitespace; do not use it with other tokenizers. If the tokenizer is also case-insensitive and
    splits off punctuation, "word", "Word" and "word," share one cache entry for their letters.
    """

    def __init__(self, tokenizer_json: str, word_cache: dict | None = None) -> None:
        self._cache = word_cache
        if word_cache == {}:
            word_cache.update(
                is_final=_end_of_word_mask(tokenizer_json),
                words=_WordCache(_CACHED_BYTES),
            )
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator_ids = _encode_text(self._tokenizer, _SEPARATOR)
        # The same model without normalization or regex matching, which cost more than its merges.
        self._bare = Tokenizer(self._tokenizer.model)
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self._bare.pre_tokenizer = Sequence(
            [byte_level, CharDelimiterSplit(_BYTE_LEVEL_SPACE)]
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids as packed bytes."""
        if self._cache is None:
            return [
                _encode_text(self._tokenizer, text).tobytes()
                for text in texts.to_pylist()
            ]
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        if self._cache["is_final"] is None:
            ids = self._look_up(word_lists.flatten(), self._encode_words)
        else:
            ids = self._look_up_parts(word_lists.flatten())
        return pc.binary_join(
            to_list_array(list_lengths(word_lists), ids), b""
        ).to_pylist()

    def _look_up_parts(self, words: pa.Array) -> pa.Array:
        """Look up each word's letters and remainder separately, and concatenate their token ids."""
        dict_encoded = pc.dictionary_encode(words)
        letters, remainder = _split_trailing_punctuation(dict_encoded.dictionary)
        ids = self._look_up(letters, self._encode_letters), self._look_up(
            remainder, self._encode_words
        )
        return pc.binary_join_element_wise(*ids, b"").take(dict_encoded.indices)

    def _look_up(
        self, words: pa.Array, encode: Callable[[list[str]], list[bytes]]
    ) -> pa.Array:
        """Return each word's token ids. Cache misses are encoded once and added to the cache."""
        dict_encoded = pc.dictionary_encode(words)
        cache = self._cache["words"]
        hashes = hash_all(to_utf8_bytes(dict_encoded.dictionary))
        ids = cache.find(dict_encoded.dictionary, hashes)
        is_miss = ids.is_null()
        new_words = dict_encoded.dictionary.filter(is_miss)
        new_ids = []
        words_to_encode = new_words.to_numpy(zero_copy_only=False).tolist()
        for start in range(0, len(words_to_encode), _WORDS_PER_CALL):
            new_ids += encode(words_to_encode[start : start + _WORDS_PER_CALL])
        cache.add(new_words, hashes[is_miss.to_numpy(zero_copy_only=False)], new_ids)
        ids = pc.replace_with_mask(ids, is_miss, pa.array(new_ids, pa.binary()))
        return ids.take(dict_encoded.indices)

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Encode lowercase alphabetic words in one call, splitting after end-of-word tokens."""
        ids = _encode_text(self._bare, " ".join(words))
        ends = (
            (np.flatnonzero(self._cache["is_final"][ids]) + 1) * ID_TYPE.itemsize
        ).tolist()
        if len(ends) != len(words):
            return self._encode_words(words)
        data = ids.tobytes()
        return [
            data[start:end] for start, end in zip([0, *ends[:-1]], ends, strict=True)
        ]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words in one call with a separator after each, or individually if ambiguous."""
        ids = _encode_text(self._tokenizer, f" {_SEPARATOR} ".join([*words, ""]))
        ends = (
            np.flatnonzero(np.isin(ids, self._separator_ids)) * ID_TYPE.itemsize
        ).tolist()
        if len(self._separator_ids) != 1 or len(ends) != len(words):
            return [_encode_text(self._tokenizer, word).tobytes() for word in words]
        data = ids.tobytes()
        starts = [0, *(end + ID_TYPE.itemsize for end in ends[:-1])]
        return [data[start:end] for start, end in zip(starts, ends, strict=True)]
