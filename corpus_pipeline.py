"""Pipeline that converts raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data> <output>

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Its result is checkpointed as Parquet in the shared folder and read back by the next stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillcast import build_session
from tillcast.llm import exact_dedup, mixing, packing, queries, simhash, toxicity
from tillcast.llm.frames import store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labels in ``sf_dir`` and drop the documents it flags."""
    return toxicity.drop_toxic(docs, queries.fit_toxicity_model(docs, sf_dir))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, keeping the largest ID in each group."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by SimHash similarity, keeping the smallest ID in each cluster."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch using the target source weights. Copies keep their document ID."""
    return mixing.mix_sources(
        docs, mixing.temperature_weights(queries.MIX_EXPONENT), with_draws=False
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document and assign each piece, with its token IDs, to a training sequence."""
    return packing.assign_pieces_to_sequences(queries.tokenize_documents(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.data)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
