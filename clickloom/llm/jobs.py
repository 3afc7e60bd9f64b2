"""Jobs that run the corpus operators with production settings on the tables in a data directory.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages``, ``conversations`` and
``embeddings``, each stored as ``<name>.parquet``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm import quality
from clickloom.llm.chat import format_conversations
from clickloom.llm.decontamination import find_contamination
from clickloom.llm.frames import checkpoint
from clickloom.llm.licenses import scan_licenses
from clickloom.llm.mixing import mix_sources
from clickloom.llm.near_duplicates import cluster_near_duplicates
from clickloom.llm.neighbours import nearest_neighbours
from clickloom.llm.repeats import remove_repeats
from clickloom.llm.token_store import TokenStore
from clickloom.llm.urls import classify_urls
from clickloom.sources.literals import create_literal_df
from clickloom.sources.scratch import release, create_temp_dir

URL_RULES = [
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
]
# Tracking, adult, gambling and spam sites, blocked when no URL rule matches.
BLOCKED_SITES = [
    "ads-track.example.com",
    "adult-x.example.net",
    "casino-win.example.com",
    "cheap-pills.example.com",
    "free-bets.example.com",
    "spam-farm.example.com",
]
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


URL_FILTER_SQL = f"""
with rules(entry, action) as (values {", ".join(map(str, URL_RULES))}),
urls as (
    select page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages
),
judged as (
    select *,
        (select arg_max([entry, action], length(entry)) from rules
            where ends_with('.' || host, '.' || split_part(entry, '/', 1))
                and starts_with(path, entry[strpos(entry, '/'):])) as fit,
        (select max(site) from unnest({BLOCKED_SITES}) as sites(site)
            where ends_with('.' || host, '.' || site)) as site
    from urls
)
select page_id, host, path, fit[1] as rule,
    coalesce(fit[2], if(site is null, 'allow', 'block')) as verdict,
    if(fit is null, site, null) as listed
from judged
"""


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching rule."""
    rules = create_literal_df(spark, URL_RULES, "entry string, action string")
    blocklist = create_literal_df(spark, zip(BLOCKED_SITES), "entry string")
    return classify_urls(read_table(spark, data_dir, "pages"), rules, blocklist)


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it is in the quality sample."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return sample_like_labelled(documents, labels)


def sample_like_labelled(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply importance resampling, targeting the documents labelled as good and non-toxic."""
    target = checkpoint(
        quality.select_target_documents(documents, labels).select("text", "lang")
    )
    toxic_words = quality.find_discriminative_words(
        quality.select_toxic_documents(documents, labels), target
    )
    model = quality.fit_importance_model(documents, target, marked=toxic_words)
    release(target)
    return quality.resample(documents, model)


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of 200+ bytes; return per-document counts and a hash of the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the roles in each conversation and render it as ChatML."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and the match evidence."""
    documents, benchmark_items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark_items)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a data mixture that rebalances the sources, with one row per document and epoch."""
    mixture = mix_sources(read_table(spark, data_dir, "documents"))
    return mixture.select(
        "document.doc_id", "document.source", *mixture.drop("document").columns
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids, then read the files back and return an audit report."""
    return store_and_audit(read_table(spark, data_dir, "documents"))


def store_and_audit(
    documents: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store and read back ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    If ``folder`` is omitted, the store is temporary and lasts until the application ends.
    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = documents.sparkSession
    store = TokenStore(spark, folder or create_temp_dir(spark, "tokens").path)
    store.write(
        documents, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER}", END_ID
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
