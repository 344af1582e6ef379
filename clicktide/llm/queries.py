"""Queries that run each corpus operator on a full table with its production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm import (
    exact_dedup,
    language,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    passages,
    pii,
    quality,
    url_filter,
)
from clicktide.llm.odd_sketch import Similarity
from clicktide.llm.pii_examples import generate_synthetic_examples
from clicktide.llm.pii_patterns import PATTERN_KINDS
from clicktide.llm.url_filter import ALLOW, BLOCK
from clicktide.sources.tables import table_path

# Explicit allow and block rules as (host, path prefix, verdict).
SITE_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
# Hosts containing any of these words are blocked unless a site rule matches.
BLOCKED_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "xxx")

# Weights are assigned round-robin in source order. The total budget is 1.5x the corpus size.
MIX = {"weights": (3, 1, 2), "budget": 1.5, "max_copies": 2}
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read all columns of a Parquet table in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table))


def tokenizer_path(folder: str | None = None) -> str:
    """Return the path of the packing tokenizer. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of 50+ words that exactly or nearly duplicate text in an earlier document."""
    return passages.find_repeated_passages(read_table(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its site ``rule``, falling back to a host ``pattern``."""
    rules = [(*rule, 1) for rule in SITE_RULES]
    rules += [(f"*^{word}^*", "", BLOCK, 0) for word in BLOCKED_HOST_WORDS]
    verdicts = url_filter.apply_url_rules(
        read_table(spark, data_dir, "pages"), url_filter.create_rule_table(spark, rules)
    )
    return verdicts.select(
        "page_id",
        "host",
        "path",
        F.when(F.col("priority") == 1, F.col("rule")).alias("rule"),
        "verdict",
        F.when(F.col("priority") == 0, F.col("rule")).alias("pattern"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's target."""
    plan = mixing.plan_mix(read_table(spark, data_dir), **MIX)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    return packing.pack_documents(read_table(spark, data_dir), tokenizer_path()).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the thresholds and learned rules."""
    docs = read_table(spark, data_dir)
    rules = quality.learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    return quality.evaluate_quality(docs, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rule",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return exact_dedup.find_duplicate_groups(
        spark, table_path(data_dir, "documents")
    ).drop("location")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched spans."""
    tagger = pii.train_pii_tagger(generate_synthetic_examples(spark))
    pattern_spans = F.filter("pii", lambda span: ~span.tagged)

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return pii.find_pii(read_table(spark, data_dir), tagger).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS],
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs at 85% similarity of five-word shingles."""
    return near_dedup.find_near_duplicate_groups(
        read_table(spark, data_dir), Similarity(percent=85)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir).withColumn("held_out", held_out)
    model = language.train_language_model(docs.where(~F.col("held_out")))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents and return counts and a digest of the remaining text."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return line_dedup.apply_keep_bitmaps(
        docs, line_dedup.compute_keep_bitmaps(docs)
    ).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
