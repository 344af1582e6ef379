"""Deduplicate lines across documents to remove boilerplate such as menus, footers and licences.

Only each line's hash, document key and position are shuffled. These are range-partitioned by hash
and sorted by document and position, so each group of equal hashes starts with its first occurrence.
The result is a small bitmap per document, which can be stored and applied at read time.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.llm.text import WHITE_SPACE, ascii_lower, lines, text_or_empty
from clicktide.operators.joins import shuffle_partitions
from clicktide.storage.workspace import materialize

_LINES_PER_BLOCK = 64
_KEEP_ALL = -1
_JOIN_KEY = ["doc_id", "checksum"]


def compute_keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Return ``doc_id``, text ``checksum`` and ``keep_bitmap`` for documents with lines to drop.

    Lines are compared after trimming whitespace and ASCII lowercasing, and only if at least
    ``min_chars`` code points remain. Such a line is kept only in the smallest ``doc_id`` that
    contains it, including any repeats within that document.

    The bitmap maps the index of each 64-line block to a bitmask whose bit ``n`` is set if line
    ``n`` of the block is kept. Blocks and documents with nothing to drop are omitted to save space.
    Rows with a null id are ignored. Rows that share an id count as one document, but each of their
    texts gets its own bitmap.
    """
    trimmed = F.btrim("line", F.lit(WHITE_SPACE))
    # Materialize because range partitioning reads its input twice.
    occurrences = materialize(
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", _checksum(), "text")
        .select(
            *_JOIN_KEY, F.posexplode(lines(text_or_empty())).alias("position", "line")
        )
        .where(F.length(trimmed) >= min_chars)
        .select(_hash_128(ascii_lower(trimmed)).alias("hash"), *_JOIN_KEY, "position")
    )
    # Salt by document to avoid skew from very common lines. Only one document per hash and salt
    # reaches the second sort, so no task processes all occurrences of a line.
    salted = occurrences.withColumn(
        "slice", F.pmod(F.xxhash64("doc_id"), shuffle_partitions(docs))
    )
    local_marks = materialize(
        _mark_first_occurrences(salted, "hash", "slice").drop("slice")
    )
    global_marks = _mark_first_occurrences(local_marks.where("is_first"), "hash")

    return (
        local_marks.unionByName(global_marks)
        .where(~F.col("is_first"))
        .repartition(*_JOIN_KEY)
        .groupBy(*_JOIN_KEY, _block(F.col("position")).alias("block"))
        .agg(F.expr(f"~bit_or(shiftleft(1L, position % {_LINES_PER_BLOCK})) AS bits"))
        .groupBy(*_JOIN_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("block", "bits"))).alias("blocks"))
        .select(*_JOIN_KEY, F.map_from_entries("blocks").alias("keep_bitmap"))
    )


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Drop duplicate lines from ``text`` and add ``n_lines`` (original count) and ``n_dropped``.

    All rows are returned. A null or empty text counts as one empty line and becomes the empty
    string. A text that has changed since its bitmap was computed keeps all its lines.
    """

    def should_keep_line(_: Column, position: Column) -> Column:
        bits = F.try_element_at("keep_bitmap", _block(position))
        return (
            F.bit_get(F.coalesce(bits, F.lit(_KEEP_ALL)), position % _LINES_PER_BLOCK)
            == 1
        )

    cleaned = (
        F.col("row")
        .withField("text", F.concat_ws("\n", "kept"))
        .withField("n_lines", F.size("lines").cast("long"))
        .withField("n_dropped", (F.size("lines") - F.size("kept")).cast("long"))
    )
    return (
        docs.select("doc_id", _checksum(), F.struct("*").alias("row"))
        .join(bitmaps, _JOIN_KEY, "left")
        .withColumn("lines", lines(text_or_empty("row.text")))
        .withColumn("kept", F.filter("lines", should_keep_line))
        .select(cleaned.alias("row"))
        .select("row.*")
    )


def _mark_first_occurrences(occurrences: DataFrame, *partition_cols: str) -> DataFrame:
    """Set ``is_first`` on the lines of the smallest ``doc_id`` in each ``partition_cols`` group."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy("doc_id", "position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        occurrences.repartitionByRange(*partition_cols)
        .sortWithinPartitions(*partition_cols, "doc_id", "position")
        .withColumn("is_first", F.first("doc_id").over(window) == F.col("doc_id"))
    )


def _checksum() -> Column:
    return F.crc32(text_or_empty()).alias("checksum")


def _hash_128(key: Column) -> Column:
    return F.unhex(F.substring(F.sha2(key, 256), 1, 32))


def _block(position: Column) -> Column:
    return F.floor(position / _LINES_PER_BLOCK).cast("int")
