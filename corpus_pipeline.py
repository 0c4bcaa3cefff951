"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input folder. All but the last preserve their input
columns, regardless of name. Every stage treats null text as empty, processes long text without truncation, and returns
an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.llm import decontamination, line_dedup, queries, simhash, toxicity
from citydesk.llm.tables import stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model, which is fitted on the labels in ``sf_dir``.

    Each row is scored on its text alone, even if its id is null or duplicated. Empty text gets the lowest score.
    """
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines shared by many documents, and recompute ``n_chars``.

    All rows are kept, and null text becomes empty. Duplicate rows count once, and rows with a null id keep all lines.
    """
    cleaned = line_dedup.drop_frequent_lines(docs, with_counts=False)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates.

    Texts without words form one cluster, duplicate rows are kept once, and all rows with a null id are kept.
    """
    return simhash.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that copy an item from the benchmark in ``sf_dir``.

    Rows that share an id are dropped together. Rows with empty text or a null id are kept.
    """
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' tokens into chunks and pack them into sequences with an even mixture of sources.

    Every row is packed, even with a null id or source. Empty text yields only the end token.
    """
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each result is written to shared storage and read back."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
