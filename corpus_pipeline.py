"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables. Every stage
except the last returns the retained documents with their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tiercast.llm.decontamination import decontaminate
from tiercast.llm.joins import anti_join_on_row_key
from tiercast.llm.language_id import fit_text_model, identify_languages
from tiercast.llm.near_duplicates import drop_near_duplicates
from tiercast.llm.packing import pack_documents
from tiercast.llm.personal_data import redact_personal_data
from tiercast.llm.queries import read_corpus_table
from tiercast.llm.tokens import Vocabulary
from tiercast.sources.reports import Reports


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters, an unknown language, or a low-confidence language prediction."""
    predictions = identify_languages(
        docs, read_corpus_table(spark, sf_dir, "pages"), fit_text_model(docs)
    )
    return anti_join_on_row_key(docs, predictions.where(~col("accepted")))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity of at least 0.8), keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item or contain a shorter item in full."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No documents are dropped."""
    return redact_personal_data(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk, with its token ids, to a position in a sequence of at most 2,048 tokens."""
    return pack_documents(docs, Vocabulary(spark), with_ids=True)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_quotes),
    ("pii", mask_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. ``packing.assemble_sequences`` turns the result into training sequences.

    Each stage's output is written as Parquet under the stage name and read back by the next stage. Output goes to
    ``output_dir``, which must be a new directory, or to the shared directory by default.
    """
    writer = Reports(spark, "corpus_pipeline", output_dir)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = writer.table(name, stage(spark, docs, sf_dir))
    return docs
