"""Toxicity scoring with a factorization machine over hashed terms.

Each text is a binary bag of terms (lowercased words and their stems), so a word counts regardless
of its position or the text's length. Each term has a linear weight and latent factors that capture
pairwise interactions, such as an insult co-occurring with the mention of a group.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    lit,
    log,
    when,
    xxhash64,
)

from tillcast.llm.batches import (
    to_utf8_bytes,
    hash_all,
    list_lengths,
    list_parent_indices,
    iter_text_slices,
    to_list_array,
)
from tillcast.llm.factorization import FactorizationMachine
from tillcast.llm.frames import store, sanitize_text
from tillcast.sources.files import temporary_folder

THRESHOLD = 0.3

# Stems are proper prefixes of a word, so inflected forms share their stems.
_STEM_LENGTHS = (4, 5, 6, 7)
_NON_WORD_PATTERN = r"[^\pL\pM\pN ]+"
# Critical value of the likelihood-ratio statistic at p = 0.001.
_CHI2_CRITICAL_VALUE = 10.83
# Also keep the most frequent terms: they may be uninformative alone but matter in interactions.
_CONTEXT_TERMS = 256


def _tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's text index and word id, plus the word and stem hashes per word id."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_WORD_PATTERN, " "
    )
    word_lists = pc.ascii_split_whitespace(normalized)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    dict_encoded = pc.dictionary_encode(words.filter(is_word))
    words = dict_encoded.dictionary
    lengths = pc.utf8_length(dict_encoded.dictionary).to_numpy()
    # A word that is too short for a stem reuses its own hash, which adds no new term.
    hashes = np.tile(hash_all(to_utf8_bytes(words)), (1 + len(_STEM_LENGTHS), 1))
    for stem_hashes, stem_length in zip(hashes[1:], _STEM_LENGTHS, strict=True):
        stems = pc.utf8_slice_codeunits(
            words.filter(lengths > stem_length), 0, stem_length
        )
        # Invert the bits to distinguish a stem from a word with the same spelling.
        stem_hashes[lengths > stem_length] = ~hash_all(to_utf8_bytes(stems))
    return (
        list_parent_indices(list_lengths(word_lists))[is_word],
        dict_encoded.indices.to_numpy(),
        hashes.view(np.int64),
    )


def _lookup_term_indices(vocabulary: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return each term's vocabulary index, or -1 for out-of-vocabulary terms."""
    indices = pc.index_in(terms.ravel(), value_set=pa.array(vocabulary))
    return indices.fill_null(-1).to_numpy().reshape(terms.shape)


def _distinct_terms_per_text(
    texts: np.ndarray, term_indices: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate non-negative term indices per text; return the counts and flattened indices."""
    pairs = np.sort((texts << 32 | term_indices)[term_indices >= 0])
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return np.bincount(pairs >> 32, minlength=num_texts), pairs & 0xFFFFFFFF


def _extract_hashed_terms(texts: pa.Array) -> pa.Array:
    chunks = []
    for row_slice in iter_text_slices(texts):
        text_indices, word_ids, hashes = _tokenize_and_hash(texts[row_slice])
        terms = pc.dictionary_encode(hashes.ravel())
        term_indices = terms.indices.to_numpy().reshape(hashes.shape)
        lengths, distinct_indices = _distinct_terms_per_text(
            text_indices, term_indices[:, word_ids], len(texts[row_slice])
        )
        chunks.append(to_list_array(lengths, terms.dictionary.take(distinct_indices)))
    return pa.concat_arrays(chunks)


@dataclass(frozen=True)
class ToxicityModel:
    """A picklable vocabulary of hashed terms and the factorization machine trained on it."""

    vocabulary: np.ndarray
    machine: FactorizationMachine

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        scores = np.empty(len(texts))
        for row_slice in iter_text_slices(texts):
            text_indices, word_ids, hashes = _tokenize_and_hash(texts[row_slice])
            term_indices = _lookup_term_indices(self.vocabulary, hashes)[:, word_ids]
            scores[row_slice] = self.machine.probabilities(
                *_distinct_terms_per_text(
                    text_indices, term_indices, len(texts[row_slice])
                )
            )
        return scores

    def score(self, text_col: str) -> Column:
        """Return the toxicity probability of ``text_col`` as a column expression."""

        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.score_texts(texts))

        return arrow_udf(toxicity, "double")(sanitize_text(text_col))


def _log_likelihood(toxic_count: Column, texts: Column) -> Column:
    """Return the maximum Bernoulli log-likelihood of ``toxic_count`` positives out of ``texts``."""
    class_counts = (toxic_count, texts - toxic_count)
    return sum(
        when(count > 0, count * log(count / texts)).otherwise(0.0)
        for count in class_counts
    )


def _select_vocabulary(
    examples: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most discriminative and most frequent terms, with likelihood-ratio statistics."""
    agg_exprs = F.sum("label").alias("toxic"), F.count("*").alias("texts")
    total_toxic, total_texts = (
        lit(total or 0) for total in examples.agg(*agg_exprs).first()
    )
    counts_df = (
        examples.select("label", explode("terms").alias("term"))
        .groupBy("term")
        .agg(*agg_exprs)
    )
    toxic_count = col("toxic")
    text_count = col("texts")
    split_log_likelihood = _log_likelihood(toxic_count, text_count) + _log_likelihood(
        total_toxic - toxic_count, total_texts - text_count
    )
    counts_df = counts_df.withColumn(
        "evidence",
        2 * (split_log_likelihood - _log_likelihood(total_toxic, total_texts)),
    )
    significant_df = counts_df.filter(col("evidence") >= _CHI2_CRITICAL_VALUE).orderBy(
        desc("evidence"), "term"
    )
    frequent_df = counts_df.orderBy(desc("texts"), desc("evidence"), "term")
    selected = (
        significant_df.limit(max_terms)
        .union(frequent_df.limit(_CONTEXT_TERMS))
        .toArrow()
    )
    terms, row_indices = np.unique(selected["term"].to_numpy(), return_index=True)
    return terms, selected["evidence"].to_numpy()[row_indices]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 2048,
    rank: int = 8,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train on the full texts of at most ``max_examples`` labelled ids, sampled by hash.

    Spark extracts and counts the terms. The factorization machine is then fitted on a vocabulary
    of the ``max_terms`` most discriminative terms and the few hundred most frequent ones.
    ``rank`` is the number of latent factors per term.

    Null ids and labels are ignored, and an id with several labels is toxic if any is positive.
    With no training examples, the model scores every text 0.1.
    """
    ids = col(id_col).alias("id")
    labels_df = labels.select(
        ids, (col(label_col).cast("int") > 0).cast("int").alias("label")
    )
    labels_df = labels_df.dropna().groupBy("id").agg(F.max("label").alias("label"))
    sample_df = labels_df.orderBy(xxhash64(lit(seed), "id"), "id").limit(max_examples)
    texts = docs.select(ids, col(text_col).alias("text")).join(
        broadcast(sample_df), "id"
    )
    terms = arrow_udf(_extract_hashed_terms, "array<bigint>")(sanitize_text("text"))

    with temporary_folder(docs.sparkSession, "toxicity") as folder:
        examples = store(texts.select("id", "label", terms.alias("terms")), folder)
        vocabulary, llr_scores = _select_vocabulary(examples, max_terms)

        def to_vocabulary_indices(terms: pa.Array) -> pa.Array:
            term_indices = _lookup_term_indices(vocabulary, terms.flatten().to_numpy())
            lengths, distinct_indices = _distinct_terms_per_text(
                list_parent_indices(list_lengths(terms)), term_indices, len(terms)
            )
            return to_list_array(lengths, distinct_indices.astype(np.int32))

        examples = examples.withColumn(
            "terms", arrow_udf(to_vocabulary_indices, "array<int>")("terms")
        )
        # Sort for a reproducible fit, and reapply the limit in case of duplicate ids.
        table = examples.orderBy("id", "terms").limit(max_examples).toArrow()

    features = table["terms"].combine_chunks()
    targets = table["label"].to_numpy()
    fm_model = FactorizationMachine(len(vocabulary), rank, seed)
    # Regularize the linear weights of less discriminative terms more strongly.
    penalties = (_CHI2_CRITICAL_VALUE / (2 + llr_scores)) ** 2
    fm_model.fit(
        list_lengths(features), features.flatten().to_numpy(), targets, penalties
    )
    return ToxicityModel(vocabulary, fm_model)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``score`` from 0 to 1, and ``predicted``: 1 if ``score >= threshold``, else 0.

    Only the text is scored, so identical texts get identical scores. Null or empty texts get the
    model's baseline score.
    """
    scored_df = docs.withColumn("score", model.score(text_col))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return docs.filter(model.score(text_col) < threshold)
