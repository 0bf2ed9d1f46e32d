"""Corpus jobs that run on a directory with the ``documents``, ``pages``, ``labels`` and ``benchmark`` tables."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    bool_and,
    col,
    concat,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
)

from tiercast.llm.addresses import extract_doc_id
from tiercast.llm.decontamination import find_contamination
from tiercast.llm.joins import join_salted
from tiercast.llm.language_id import fit_text_model, identify_languages
from tiercast.llm.license_rules import PLAIN_NAMES
from tiercast.llm.licenses import scan_licenses
from tiercast.llm.lm_scoring import score_documents
from tiercast.llm.near_duplicates import find_near_duplicate_groups
from tiercast.llm.packing import pack_documents
from tiercast.llm.personal_data import personal_data_spans
from tiercast.llm.token_files import read_token_files, write_token_files
from tiercast.llm.tokens import Vocabulary
from tiercast.llm.url_filter import Rule, classify_urls
from tiercast.session import new_scratch_path

URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
COUNTED_KINDS = ("email", "ip", "card", "phone")


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def duckdb_statement(job_name: str) -> str:
    """Return the DuckDB reference query for the job's columns that have an exact definition."""
    return (resources.files(__package__) / "sql" / f"{job_name}.sql").read_text(
        encoding="utf-8"
    )


def token_file_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as range-coded token files, then read back each document's offset and checksum."""
    path = output_dir or new_scratch_path(spark, "tokens")
    write_token_files(read_corpus_table(spark, data_dir), path, Vocabulary(spark))
    return read_token_files(spark, path, with_ids=False)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. A page's outcome is good if its document is labelled high-quality and non-toxic."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    is_good = bool_and((col("quality") == 1) & (col("toxic") == 0))
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(is_good.alias("good"))
    )
    outcomes = join_salted(
        pages.withColumn("doc_id", extract_doc_id(col("url"))), labels, "doc_id"
    )
    return classify_urls(pages, outcomes, URL_RULES).drop("url")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with language models trained on six sevenths of the corpus."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return score_documents(
        read_corpus_table(spark, data_dir), held_out, Vocabulary(spark)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language. ``lang`` is only a training label for the text model, never a feature."""
    docs = read_corpus_table(spark, data_dir)
    return identify_languages(
        docs, read_corpus_table(spark, data_dir, "pages"), fit_text_model(docs)
    ).drop("row")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_documents(read_corpus_table(spark, data_dir), Vocabulary(spark))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report licenses per document. Base columns count only plain-name matches, even if another rule covers them."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    scanned = scan_licenses(read_corpus_table(spark, data_dir).select("doc_id", "text"))
    scanned = scanned.withColumn(
        "base",
        F.filter("detections", lambda detection: detection["rule"] < len(PLAIN_NAMES)),
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels(col("base.label")).alias("base_labels"),
        format_labels(concat("base.label", "licenses")).alias("labels"),
        col("license_score").alias("score"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at similarity 0.85, and whether deduplication retains it."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), similarity=0.85
    ).drop("row", "leader")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII spans per document, with counts and a digest for the four kinds detected without context keywords."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    doc_spans = read_corpus_table(spark, data_dir).select(
        "doc_id", personal_data_spans().alias("spans")
    )
    return doc_spans.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ],
        sha2(format_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
