"""Main content extraction from web pages using a recurrent sequence labeller.

Each page is parsed into a sequence of leaf blocks. Each block's tag path and words are hashed into
a feature vector, and a bidirectional LSTM labels every block using the whole page as context.

Training is weakly supervised: labels come from the markup of a bounded corpus sample, which often
distinguishes main content from boilerplate. Data augmentation masks that markup during training,
so the model also learns from words, text lengths and neighbouring blocks.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, lit, xxhash64

from tillcast.llm.batches import hash_all, list_parent_indices, iter_text_slices
from tillcast.llm.blocks import BOILERPLATE, MAIN, UNMARKED, Block, parse_blocks
from tillcast.llm.frames import sanitize_text
from tillcast.llm.learning import Adam
from tillcast.llm.lstm import BidirectionalLstm

# Indices into a block's feature vector.
_CONSTANT, _MARKED_MAIN, _MARKED_BOILERPLATE, _LENGTH, _LINK_SHARE, _IS_HEADING = range(
    6
)
_PATH, _WORDS = slice(6, 70), slice(70, 102)
# Feature values for a main/boilerplate marker (a highly reliable signal) and a tag path token.
_MARK, _NAME = 4.0, 0.25

_HEADINGS = frozenset(f"<h{level}>" for level in range(1, 7))
_MIN_PROSE_CHARACTERS = 60
_HIDDEN_UNITS = 12
_TRAINING_STEPS = 400
_PAGES_PER_BATCH = 16
_LEARNING_RATE = 0.03
_WEIGHT_DECAY = 1e-4
# Long pages are randomly downsampled to this many blocks for training.
_TRAINING_BLOCKS = 48


class _Example(NamedTuple):
    vectors: np.ndarray
    labels: np.ndarray


def _hashed_counts(token_lists: list, buckets: slice) -> np.ndarray:
    """Count the tokens in each hash bucket for each token list."""
    num_buckets = buckets.stop - buckets.start
    bucket_ids = (
        hash_all([token for tokens in token_lists for token in tokens]) % num_buckets
    ).astype(np.int64)
    flat_indices = (
        list_parent_indices([len(tokens) for tokens in token_lists]) * num_buckets
        + bucket_ids
    )
    return np.bincount(flat_indices, minlength=len(token_lists) * num_buckets).reshape(
        -1, num_buckets
    )


def featurize_blocks(blocks: list[Block]) -> np.ndarray:
    """Build the feature matrix, with one row per block."""
    vectors = np.empty((len(blocks), _WORDS.stop), np.float32)
    markers = np.array([block.marking for block in blocks])
    word_counts = _hashed_counts(
        [block.text.encode().lower().split() for block in blocks], _WORDS
    )
    vectors[:, _CONSTANT] = 1
    vectors[:, _MARKED_MAIN] = _MARK * (markers == MAIN)
    vectors[:, _MARKED_BOILERPLATE] = _MARK * (markers == BOILERPLATE)
    vectors[:, _LENGTH] = np.tanh(
        np.log([len(block.text) / _MIN_PROSE_CHARACTERS for block in blocks])
    )
    vectors[:, _LINK_SHARE] = [block.link_share for block in blocks]
    vectors[:, _IS_HEADING] = [
        not _HEADINGS.isdisjoint(block.path[-1:]) for block in blocks
    ]
    vectors[:, _PATH] = _NAME * (
        _hashed_counts([block.path for block in blocks], _PATH) > 0
    )
    vectors[:, _WORDS] = word_counts / word_counts.sum(axis=1, keepdims=True)
    return vectors


def _weak_labels(blocks: list[Block], vectors: np.ndarray) -> np.ndarray:
    """Label main content from markup, falling back to prose and the headings and text leading into it."""
    markers = np.array([block.marking for block in blocks])
    if (markers == MAIN).any():
        return markers == MAIN
    is_text = (markers == UNMARKED) & (vectors[:, _LINK_SHARE] < 0.5)
    is_prose = is_text & (vectors[:, _LENGTH] >= 0)
    if not is_prose.any():
        return is_text
    content_started = np.logical_or.accumulate(
        is_prose | is_text & (vectors[:, _IS_HEADING] > 0)
    )
    return is_text & content_started & np.logical_or.accumulate(is_prose[::-1])[::-1]


def _build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for blocks in filter(
            None, (parse_blocks(html.as_py()) for html in batch["html"])
        ):
            vectors = featurize_blocks(blocks)
            sample_indices = np.sort(
                np.random.default_rng(0).permutation(len(blocks))[:_TRAINING_BLOCKS]
            )
            labels = _weak_labels(blocks, vectors)[sample_indices]
            yield pa.record_batch(
                {"vectors": [vectors[sample_indices].ravel()], "labels": [labels]}
            )


def _augment_example(example: _Example, rng: np.random.Generator) -> _Example:
    """Randomly perturb a page's layout and markup to simulate other sites."""
    indices = np.arange(len(example.labels))
    if example.labels.any() and rng.random() < 0.3:
        # Drop some or all of the boilerplate blocks.
        indices = indices[
            example.labels | (rng.random(len(indices)) < rng.choice([0, 0.5]))
        ]
    # Insert boilerplate around the article and simulated comments or ads within it. These blocks
    # are copied from the same page, so their text resembles the rest of it.
    edge_positions = rng.choice([0, len(indices)], rng.integers(4))
    positions = np.append(
        edge_positions, rng.integers(len(indices) + 1, size=rng.integers(3))
    )
    vectors = example.vectors[
        np.insert(indices, positions, rng.choice(indices, len(positions)))
    ]
    labels = np.insert(example.labels[indices], positions, False)

    # Mask a boilerplate marker only if the block is still identifiable, either by its link density
    # or because the main content is marked.
    main_is_marked = labels.any() and rng.random() < 0.6
    is_identifiable = main_is_marked | (vectors[:, _LINK_SHARE] > 0.5)
    is_unmarked = is_identifiable & (rng.random(len(labels)) < rng.choice([0, 0.5, 1]))
    is_original = np.insert(np.ones(len(indices), bool), positions, False)
    if main_is_marked == example.vectors[:, _MARKED_MAIN].any():
        is_unmarked |= is_original & (vectors[:, _MARKED_BOILERPLATE] == 0)
    vectors[:, _MARKED_MAIN] = _MARK * (labels & main_is_marked)
    vectors[:, _MARKED_BOILERPLATE] = _MARK * ~(labels | is_unmarked)
    if rng.random() < 0.7:
        # Permute the tag path buckets to simulate different names for the same elements.
        vectors[:, _PATH] = rng.permutation(vectors[:, _PATH], axis=1)
    return _Example(vectors, labels)


def fit_labeller(
    pages: DataFrame,
    max_pages: int = 1000,
    seed: int = 0,
    id_col: str = "page_id",
    html_col: str = "html",
) -> BidirectionalLstm:
    """Train a labeller on at most ``max_pages`` pages, sampled by a hash of their id.

    The returned model is picklable. It is left untrained if no sampled page contains text.
    """
    sample_key = xxhash64(lit(seed), id_col).alias("draw")
    selected_keys = pages.select(sample_key).orderBy("draw").limit(max_pages)
    sample = pages.select(sample_key, sanitize_text(html_col).alias("html"))
    sample = sample.join(broadcast(selected_keys), "draw", "left_semi")
    sample = sample.orderBy("draw", xxhash64("html")).limit(max_pages)
    table = sample.mapInArrow(
        _build_examples, "vectors array<float>, labels array<boolean>"
    ).toArrow()
    columns = zip(table["vectors"].to_numpy(), table["labels"].to_numpy(), strict=True)
    examples = [
        _Example(flat.reshape(len(labels), -1), labels) for flat, labels in columns
    ]

    labeller = BidirectionalLstm(_WORDS.stop, _HIDDEN_UNITS, seed)
    optimizer = Adam(labeller.parameters, _LEARNING_RATE, _TRAINING_STEPS)
    rng = np.random.default_rng(seed)
    for _ in range(_TRAINING_STEPS if examples else 0):
        batch_indices = rng.integers(len(examples), size=_PAGES_PER_BATCH)
        vectors, labels = zip(
            *(_augment_example(examples[index], rng) for index in batch_indices),
            strict=True,
        )
        lengths = np.array([len(page_labels) for page_labels in labels])
        gradients = labeller.gradients(
            lengths, np.concatenate(vectors), np.concatenate(labels)
        )
        for name, values in labeller.parameters.items():
            gradients[name] += _WEIGHT_DECAY * values
        optimizer.update(gradients)
    return labeller


def extract_main_texts(htmls: list[str], labeller: BidirectionalLstm) -> list[str]:
    """Return each page's predicted main content blocks, joined by newlines."""
    pages = [parse_blocks(html) for html in htmls]
    vectors = featurize_blocks([block for blocks in pages for block in blocks])
    lengths = np.array([len(blocks) for blocks in pages])
    is_main = iter((labeller.probabilities(lengths, vectors) >= 0.5).tolist())
    return [
        "\n".join([block.text for block in blocks if next(is_main)]) for blocks in pages
    ]


def extract_text(
    pages: DataFrame, labeller: BidirectionalLstm, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's main content, without a shuffle.

    The text is empty if the page is null, empty or has no main content. Malformed HTML is parsed on
    a best-effort basis. Every block is labelled, and duplicate pages produce the same text.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        chunks = (
            extract_main_texts(htmls[rows].to_pylist(), labeller)
            for rows in iter_text_slices(htmls)
        )
        return pa.array([text for texts in chunks for text in texts], htmls.type)

    return pages.withColumn(
        "text", arrow_udf(extract_batch, "string")(sanitize_text(html_col))
    )
