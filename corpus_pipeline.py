"""From raw documents to token files: filter, de-duplicate, decontaminate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves all input columns, regardless of their names. See the
operators' docstrings for how nulls, empty texts and duplicate rows are handled. Every stage
returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom import build_session
from clickloom.llm.decontamination import find_contamination
from clickloom.llm.frames import checkpoint, exclude_doc_ids
from clickloom.llm.jobs import read_table, sample_like_labelled, store_and_audit
from clickloom.llm.mixing import mix_sources
from clickloom.llm.near_duplicates import drop_near_duplicates
from clickloom.sources.scratch import release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and toxic documents rejected by resampling, filtering by ``doc_id``."""
    sample_df = sample_like_labelled(docs, read_table(spark, sf_dir, "labels"))
    return exclude_doc_ids(docs, sample_df.filter(~F.col("kept")))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Null and empty texts form a single cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, including all rows with the same ``doc_id``."""
    return exclude_doc_ids(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, returning one row per sampled copy."""
    return mix_sources(docs).select("document.*")


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write each row's token IDs, then read them back and return the offset, count and checksum."""
    return store_and_audit(docs, store_dir)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str, store_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output to Parquet.

    The token store is written to ``store_dir``. If omitted, the store is temporary and lasts for
    the lifetime of the application.
    """
    docs = raw_df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_kwargs = {"store_dir": store_dir} if stage is encode else {}
        previous_df = docs
        docs = checkpoint(stage(spark, docs, sf_dir, **stage_kwargs))
        if previous_df is not raw_df:
            release(previous_df)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder of documents, labels and benchmark")
    parser.add_argument("store_dir", help="new folder for the token store")
    arguments = parser.parse_args()
    stored = run(build_session(), arguments.data_dir, arguments.store_dir)
    stored.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()
