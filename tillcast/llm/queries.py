"""Queries that run each corpus operator with default settings on a full table in a data directory.

Results are compact reports in which text and token outputs are replaced with checksums.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from tillcast.llm import (
    exact_dedup,
    extraction,
    mixing,
    packing,
    personal_data,
    search,
    sharding,
    simhash,
    substrings,
    toxicity,
)

NUM_SHARDS = 16
# Weighting sources by the square root of their size upsamples small ones but preserves the ranking.
MIX_EXPONENT = 0.5
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 0
NUM_NEIGHBOURS = 5
QUERY_ID_STRIDE = 50

_COUNTED_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout split, whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``docs``, excluding the holdout labels."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity(docs, labels.filter(~is_held_out()))


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents with the default tokenizer and split them into pieces.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packing.tokenize_and_split(docs, path, EOS_TOKEN_ID, by_word=True)


def shard_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after scaling out by one.

    The placement policy (``law``) is ``key``: assignment depends only on the id and the layout.
    The 16 shards fill two regions, so an added shard starts a third region and documents move
    only to that shard.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    scaled_out_shard = sharding.shard_for_key(
        col("doc_id"), sharding.build_uniform_layout(NUM_SHARDS + 1)
    )
    sharded_df = sharding.assign_shards(docs, sharding.build_uniform_layout(NUM_SHARDS))
    return sharded_df.withColumn("grown_shard", scaled_out_shard)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = toxicity.score_toxicity(docs, fit_toxicity_model(docs, data_dir))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a hash of email/IP/card/phone spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in _COUNTED_KINDS
        ),
        sha2(serialize_spans(filter_spans(*_COUNTED_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch with large sources downsampled and small sources upsampled."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix_sources(docs, mixing.temperature_weights(MIX_EXPONENT))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a hash of what remains."""
    deduplicated_df = substrings.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's training sequence, offset and token id checksum."""
    pieces = tokenize_documents(read_table(spark, data_dir, "documents"))
    return packing.assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by quantized inner product for every 50th id."""
    vectors = search.quantize(read_table(spark, data_dir, "embeddings"))
    queries = vectors.filter(col("id") % QUERY_ID_STRIDE == 0)
    neighbours_df = search.top_k(queries, vectors, NUM_NEIGHBOURS, skip_own=True)
    return neighbours_df.withColumnRenamed("id", "vec_id")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication retains it."""
    groups_df = exact_dedup.find_duplicate_groups(
        spark, f"{data_dir}/documents.parquet"
    )
    return groups_df.withColumnRenamed("digest", "text_sha256").drop("text_hash")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = extraction.extract_text(pages, extraction.fit_labeller(pages))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups_df.select("doc_id", fingerprint_hex, "component_id")
