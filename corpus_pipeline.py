"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the directory of the corpus tables. Every stage except
the last preserves its input columns. See each stage's operator for how it handles null, empty and long texts, missing
and duplicate ids, extra columns and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.mixing import cyclic_weights, mix_sources
from rollbook.llm.near_duplicates import drop_near_duplicates
from rollbook.llm.packing import pack_documents
from rollbook.llm.quality import co_train
from rollbook.llm.queries import read_table
from rollbook.llm.repeated_lines import drop_repeated_runs
from rollbook.sources.scratch import short_lived_scratch, stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Co-train a quality classifier on the documents and their labels, and drop those that it rejects."""
    return co_train(docs, read_table(spark, sf_dir, "labels")).keep(docs)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate runs of lines, recompute ``n_chars``, and drop documents that become empty."""
    return drop_repeated_runs(docs, length_column="n_chars")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample documents (up to three times) to match source weights that cycle through 1, 2, 3."""
    return mix_sources(docs, cyclic_weights(docs))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including upsampled copies, and pack the chunks into 1,024-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage_fn) = STAGES
    with short_lived_scratch(spark) as persist_result:
        for _, stage_fn in upstream_stages:
            docs = stage(stage_fn(spark, docs, sf_dir))
        return persist_result(final_stage_fn(spark, docs, sf_dir))
