"""Exact text deduplication using stateful streaming.

For each digest, Spark's RocksDB state store keeps the id and location (file and row) of the first
document seen. There is no watermark, so state never expires. When a later document matches a
digest, both texts are fetched by location and compared byte for byte; a digest match alone never
drops a document. Comparison ignores whitespace and treats null as an empty string.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.text import text_or_empty, remove_white_space
from clicktide.operators.joins import salted_join, split_by_keys, with_group_totals
from clicktide.sources.topics import stream_files
from clicktide.storage import files
from clicktide.storage.workspace import materialize, unique_folder_path
from clicktide.streaming.batches import batch_folder, read_output
from clicktide.streaming.runtime import (
    StreamJob,
    start,
    start_append_stream,
    with_default_conf,
    await_termination,
)

_DOCUMENT_SCHEMA = "doc_id bigint, text string"
_VERDICT_SCHEMA = (
    "doc_id bigint, location struct<file string, row bigint>, n_chars int, digest binary, "
    "first_id bigint, is_copy boolean, variant string"
)
# Maximum number of files to select by path when fetching texts; above it, scan the whole source.
_MAX_NAMED_FILES = 10_000
# RocksDB would otherwise preallocate megabytes of disk for every state partition, however small.
_STATE_STORE_CONF = {"spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"}


class ExactDedup:
    """Incrementally deduplicates the Parquet files in ``source``, storing state in ``folder``.

    Call :meth:`catch_up` whenever new files arrive, from this process or a later one. Source files
    must not be moved or deleted. State is keyed by the first ``key_bytes`` of the SHA-256 digest;
    shorter keys reduce state size and cause more collisions, but never change :meth:`groups`.
    """

    def __init__(
        self, spark: SparkSession, source: str, folder: str, key_bytes: int = 16
    ) -> None:
        self._spark = spark
        self._key_bytes = key_bytes
        self._fingerprinting = _build_stream_job(source, folder, "fingerprints")
        self._checking = _build_stream_job(
            self._fingerprinting.output, folder, "verdicts"
        )

    def catch_up(self) -> None:
        """Check the documents in all new files for duplicates, processing each exactly once.

        Fingerprints are written first so that the stateful stream reads them instead of the texts.
        """
        doc_stream = stream_files(
            self._spark, self._fingerprinting.source, _DOCUMENT_SCHEMA
        )
        fingerprints = doc_stream.select(
            "doc_id",
            _row_location().alias("location"),
            F.length(text_or_empty()).alias("n_chars"),
            F.unhex(F.sha2(_normalised_text(), 256)).alias("digest"),
        )
        await_termination(start_append_stream(fingerprints, self._fingerprinting))

        fingerprint_stream = self._spark.readStream.schema(fingerprints.schema).parquet(
            self._checking.source
        )
        keyed = fingerprint_stream.withColumn(
            "key", F.substring("digest", 1, self._key_bytes)
        )
        # In a stream this is the micro-batch timestamp, which is stable across replays.
        timestamped = keyed.withColumn("seen_at", F.current_timestamp())
        earliest = F.min(F.struct("seen_at", "doc_id", "location"))
        first_seen = timestamped.groupBy("key").agg(earliest.alias("holder"))
        writer = keyed.unionByName(first_seen, allowMissingColumns=True).writeStream
        with with_default_conf(self._spark, _STATE_STORE_CONF):
            verdict_writer = writer.outputMode("update").foreachBatch(self._check_batch)
            await_termination(start(self._spark, verdict_writer, self._checking))

    def verdicts(self) -> DataFrame:
        """Return one row per processed document; ``is_copy`` marks a duplicate of ``first_id``.

        ``variant`` holds the text of a document whose key collided with that of a different text,
        and is empty otherwise.
        """
        return read_output(self._spark, self._checking.output, _VERDICT_SCHEMA)

    def groups(self) -> DataFrame:
        """Return the duplicate group of each document.

        Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``, ``location``.
        Each group keeps the row with the most code points, breaking ties by smallest id, nulls
        last. Repeated rows all count towards the size, and exactly one row per group is ``kept``.
        """
        rank = F.struct(
            (-F.col("n_chars")).alias("shortness"),
            F.col("doc_id").isNull().alias("anonymous"),
            "doc_id",
            "location",
        )
        grouped = with_group_totals(
            self.verdicts().withColumn("rank", rank),
            ["digest", "variant"],
            [F.min("rank").alias("best"), F.count("*").alias("group_size")],
            spread_by="location",
        )
        return grouped.select(
            "doc_id",
            F.col("best.doc_id").alias("keep_id"),
            "group_size",
            (F.col("best.location") == F.col("location")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
            "location",
        )

    def _check_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's verdicts, given its fingerprints and the first document per key."""
        batch_df = materialize(batch_df)
        is_state_row = F.col("holder").isNotNull()
        new_docs = materialize(
            salted_join(
                batch_df.where(~is_state_row).drop("holder"),
                batch_df.where(is_state_row).select(
                    "key",
                    F.col("holder.doc_id").alias("first_id"),
                    F.col("holder.location").alias("first_location"),
                ),
                "key",
                spread_by="location",
            )
        )
        is_candidate = F.col("location") != F.col("first_location")
        first_seen = new_docs.where(~is_candidate).withColumns(
            {"is_copy": F.lit(False), "variant": F.lit("")}
        )
        verdicts = first_seen.unionByName(self._compare(new_docs.where(is_candidate)))
        folder = batch_folder(self._checking.output, batch_id)
        files.write_once(verdicts.drop("key", "first_location"), folder)

    def _compare(self, candidates: DataFrame) -> DataFrame:
        contents = self._fetch(
            candidates.select("location").union(candidates.select("first_location"))
        )
        first_contents = contents.toDF("first_location", "first_content")
        is_copy = F.col("content") == F.col("first_content")
        # The prefix distinguishes a colliding empty text from "no variant".
        variant = F.when(is_copy, "").otherwise(F.concat(F.lit("="), "content"))
        with_content = candidates.join(contents, "location")
        return (
            salted_join(
                with_content, first_contents, "first_location", spread_by="location"
            )
            .withColumns({"is_copy": is_copy, "variant": variant})
            .drop("content", "first_content")
        )

    def _fetch(self, locations: DataFrame) -> DataFrame:
        """Return ``location`` and normalised ``content`` for the rows at the given locations."""
        distinct_locations = materialize(locations.distinct())
        docs = locations.sparkSession.read.schema(_DOCUMENT_SCHEMA).parquet(
            self._fingerprinting.source, recursiveFileLookup=True
        )
        paths = (
            distinct_locations.select("location.file")
            .distinct()
            .take(_MAX_NAMED_FILES + 1)
        )
        if len(paths) <= _MAX_NAMED_FILES:
            docs = docs.where(
                F.col("_metadata.file_path").isin([path for (path,) in paths])
            )
        texts, _ = split_by_keys(
            docs.select(_row_location().alias("location"), "text"), distinct_locations
        )
        return materialize(
            texts.select("location", _normalised_text().alias("content"))
        )


def find_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Compute :meth:`ExactDedup.groups` once for a Parquet file or folder, from empty state."""
    dedup = ExactDedup(spark, source, unique_folder_path(spark, "exact-dedup"))
    dedup.catch_up()
    return dedup.groups()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by text. The rows are staged once as Parquet so they can be streamed."""
    spark = docs.sparkSession
    staging_path = unique_folder_path(docs.sparkSession, "documents")
    docs.withColumn("doc_id", F.col("doc_id").cast("long")).write.parquet(staging_path)
    duplicate_locations = materialize(
        find_duplicate_groups(spark, staging_path).where("NOT kept").select("location")
    )
    staged_docs = spark.read.parquet(staging_path)
    location = _row_location(staged_docs.metadataColumn("_metadata"))
    with_location = staged_docs.select(
        F.struct("*").alias("row"), location.alias("location")
    )
    _, deduplicated = split_by_keys(with_location, duplicate_locations)
    return deduplicated.select("row.*")


def _build_stream_job(source: str, folder: str, name: str) -> StreamJob:
    output = files.join_path(folder, name)
    checkpoint = files.join_path(folder, "checkpoints", name)
    return StreamJob(source, output, checkpoint, trigger_ms=None)


def _normalised_text() -> Column:
    return remove_white_space(text_or_empty())


def _row_location(metadata: Column | None = None) -> Column:
    metadata = F.col("_metadata") if metadata is None else metadata
    return F.struct(metadata.file_path.alias("file"), metadata.row_index.alias("row"))
