"""Exact deduplication as a stateful stream over Parquet files.

The RocksDB state store holds one small, non-expiring entry per digest: the id and locator (file
and row) of the first document with that digest. Text is never stored in state. A later document
with the same digest is a duplicate candidate: both texts are fetched by locator and compared in
full, so a hash collision never merges different texts.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    current_timestamp,
    lit,
    sha2,
    struct,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tillcast.llm.frames import apply_dedup_decisions, store, sanitize_text
from tillcast.llm.locators import locator_columns, with_texts
from tillcast.operators.skew import salted_lookup_join
from tillcast.session import defaults, new_scratch_path
from tillcast.sources import files
from tillcast.sources.batch_table import BatchTable
from tillcast.sources.feed import create_file_stream_reader
from tillcast.streaming.job import StreamJob

_DOCUMENT_TYPE = "struct<doc_id: bigint, text_hash: bigint, file: string, row: bigint>"
# `holder` is the first document seen with a digest. `variant` is null except on a hash collision,
# where it contains the document's normalised text.
_DEDUP_LOG_SCHEMA = (
    f"digest string, document {_DOCUMENT_TYPE}, holder {_DOCUMENT_TYPE}, variant string"
)
# Micro-batches are few and large, so executors need not keep state stores loaded between them.
_STATE_SETTINGS = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest as lowercase hexadecimal."""
    return sha2(text, 256)


def _normalise_text(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _is_duplicate() -> Column:
    return col("document") != col("holder")


class ExactDeduplicator(StreamJob):
    """Streaming job that maps each document in Parquet files to the first with the same text.

    Comparison ignores ASCII case and treats null as empty. Source files must not be moved or
    deleted, since they are re-read to verify later duplicate candidates. ``folder`` holds the state
    and the deduplication log, so the job can stop and resume when new files arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        id_col: str = "doc_id",
        text_col: str = "text",
        digest: Callable[[Column], Column] = sha256,
    ) -> None:
        super().__init__(spark, folder)
        self.table = BatchTable(spark, f"{folder}/ledger", _DEDUP_LOG_SCHEMA)
        self.id_col = id_col
        self.text_col = text_col
        self.digest = digest

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        with defaults(self.spark, _STATE_SETTINGS):
            return super().start(stream, every)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Union each micro-batch's documents with the first-seen document for each of its digests."""
        text = sanitize_text(self.text_col)
        doc_id = col(self.id_col).cast("bigint").alias("doc_id")
        document = struct(doc_id, xxhash64(text).alias("text_hash"), *locator_columns())
        digest = self.digest(_normalise_text(text))
        new_docs = stream.select(digest.alias("digest"), document.alias("document"))
        # Both union branches reuse this small shuffle, so the texts are scanned only once.
        new_docs = new_docs.repartition("document")
        # In streaming, current_timestamp() is the batch time, so later batches never replace `holder`.
        first_seen = F.min(struct("batch_time", "document"))["document"].alias("holder")
        timestamped = new_docs.withColumn("batch_time", current_timestamp())
        return new_docs.unionByName(
            timestamped.groupBy("digest").agg(first_seen), allowMissingColumns=True
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        with files.temporary_folder(self.spark, "dedup-batch") as folder:
            batch_df.write.parquet(f"{folder}/batch")
            staged = self.spark.read.schema(batch_df.schema).parquet(f"{folder}/batch")
            new_docs = staged.filter("holder IS NULL").drop("holder")
            first_seen = staged.filter("holder IS NOT NULL").drop("document")
            joined = store(
                salted_lookup_join(new_docs, first_seen, "digest", col("document")),
                folder,
            )
            dedup_log = joined.filter(~_is_duplicate()).withColumn(
                "variant", lit(None).cast("string")
            )
            if not (candidates := joined.filter(_is_duplicate())).isEmpty():
                dedup_log = dedup_log.unionByName(self._check(candidates, folder))
            self.table.append(dedup_log, batch_name)

    def _check(self, candidates: DataFrame, folder: str) -> DataFrame:
        """Verify duplicate candidates by comparing full texts; set ``variant`` on hash collisions."""
        first_seen = candidates.withColumn("document", col("holder")).distinct()
        locators = candidates.unionByName(first_seen).select(
            "*", "document.file", "document.row"
        )
        fetched = store(
            with_texts(store(locators, folder), self.text_col, f"{folder}/texts"),
            folder,
        )

        originals = fetched.filter(~_is_duplicate()).select(
            "digest", col("text").alias("original")
        )
        pairs = salted_lookup_join(
            fetched.filter(_is_duplicate()), originals, "digest", col("document")
        )
        text, original = col("text"), col("original")
        is_match = (text == original) | (
            _normalise_text(text) == _normalise_text(original)
        )
        variant = when(is_match, None).otherwise(_normalise_text(text))
        return pairs.select("digest", "document", "holder", variant.alias("variant"))

    def read(self) -> DataFrame:
        """Return each processed document's ``doc_id``, ``digest``, ``text_hash`` and duplicate group.

        ``keep_id`` is the largest id in the group and ``group_size`` is its row count. Exactly one
        row per group is marked ``kept``, even if that id is duplicated or all ids are null.
        """
        group_key = concat_ws("#", "holder.file", "holder.row", "variant")
        members = self.table.read().select(
            "digest", "document", group_key.alias("group_key")
        )
        survivor = F.max("document").alias("keeper")
        group_size = count("*").alias("group_size")
        groups = members.groupBy("group_key").agg(survivor, group_size)
        return salted_lookup_join(members, groups, "group_key", col("document")).select(
            "document.doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (col("document") == col("keeper")).alias("kept"),
            "digest",
            "document.text_hash",
        )


def read_table_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single file as a stream."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(
        spark.read.parquet(path).schema
    )
    return reader.parquet(files.to_stream_path(spark, path))


def find_duplicate_groups(
    spark: SparkSession, path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Run a new ``ExactDeduplicator`` on a Parquet table and return each document's duplicate group."""
    job = ExactDeduplicator(spark, new_scratch_path(spark, "dedup"), id_col, text_col)
    return job.run(read_table_stream(spark, path))


def drop_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deduplicate by text, keeping one unmodified row with the largest id (nulls sort lowest).

    Locators must point to files, so the ids and texts are staged in the shared scratch directory.
    """
    with files.temporary_folder(docs.sparkSession, "dedup-texts") as folder:
        texts = docs.select(col(id_col).cast("bigint"), sanitize_text(text_col))
        texts.toDF("doc_id", "text").write.parquet(f"{folder}/texts")
        groups = find_duplicate_groups(docs.sparkSession, f"{folder}/texts")
    return apply_dedup_decisions(docs, groups, id_col, text_col)
