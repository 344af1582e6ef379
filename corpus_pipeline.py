"""Pipeline that converts raw documents into packed training sequences.

    python corpus_pipeline.py DATA OUTPUT

Each stage consumes the previous stage's output. Results are materialized as Parquet in the shared
directory, so a failure never requires recomputing more than one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from clicktide.llm import exact_dedup, language, mixing, near_dedup, packing
from clicktide.llm.queries import MIX, read_table, tokenizer_path
from clicktide.session import get_or_create_session
from clicktide.storage.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or are unlikely to be in a labelled language.

    The model is trained on the input's ``lang`` column; with no labels, all documents are dropped.
    """
    return language.filter_by_language_score(docs, language.train_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical ignoring whitespace, keeping the longest."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate group (80% similarity on five-word shingles)."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of words."""
    return mixing.apply_mix(docs, mixing.plan_mix(docs, **MIX))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its pieces with their token IDs and sequence positions."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields empty output."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    arguments = parser.parse_args()
    packing.assemble_sequences(
        run(get_or_create_session(), arguments.data)
    ).write.parquet(arguments.output)
