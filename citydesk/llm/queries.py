"""Queries that run the corpus operators with production settings, given a Spark session and an input directory.

For operators that return texts, spans or token ids, the query reports their sizes and digests, which are the values
compared when auditing a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.llm import (
    decontamination,
    extraction,
    line_dedup,
    packing,
    pii,
    simhash,
    substring_dedup,
    toxicity,
)
from citydesk.llm.batches import sanitize_text
from citydesk.llm.conversation_trie import build_trie
from citydesk.llm.digests import digest_members
from citydesk.llm.divergence import SourceProfiles
from citydesk.llm.fragments import tokenizer_path
from citydesk.llm.katz_training import fit_and_score
from citydesk.llm.token_counts import with_token_counts
from citydesk.sources.store import Store

COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_LIMIT = 2048


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table: ``documents``, ``pages``, ``benchmark``, ``labels`` or ``conversations``."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def is_held_out(n_buckets: int = 5) -> Column:
    """Return a predicate that holds out one of ``n_buckets`` hash buckets of documents for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % n_buckets == 0


def toxicity_model(spark: SparkSession, input_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the training split of the labels."""
    train_labels = read_table(spark, input_dir, "labels").filter(~is_held_out())
    return toxicity.fit_toxicity(
        read_table(spark, input_dir, "documents"), train_labels
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count, and best match with its similarity."""
    docs = read_table(spark, input_dir, "documents")
    annotated = decontamination.with_contamination(
        docs, read_table(spark, input_dir, "benchmark")
    )
    return annotated.select(
        "doc_id", "contaminated", "n_items", "item_id", "similarity"
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page using a model trained on the same crawl."""
    pages = read_table(spark, input_dir, "pages")
    extracted = extraction.with_main_text(
        pages, extraction.fit_extractor(extraction.build_weakly_labelled_pages(pages))
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def simhash_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, input_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context limit."""
    counts = with_token_counts(
        read_table(spark, input_dir, "documents"), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.select(
        "doc_id",
        F.octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_LIMIT).alias("over_limit"),
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences and return each piece with its token ids and their CRC-32 checksum."""
    pieces = packing.pack_into_pieces(
        docs, tokenizer_path(PACKING_TOKENIZER)
    ).withColumn("ids_crc32", F.crc32("ids"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document piece's position in packed sequences that all preserve the corpus's source mixture."""
    return pack_documents(read_table(spark, input_dir, "documents")).drop("ids")


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's base PII span counts by kind, base span digest, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("pii", lambda span: span["base"])
    return pii.with_personal_data(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        *map(count_base_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's line count, number of boilerplate lines dropped, and digest of the remaining text."""
    cleaned = line_dedup.drop_frequent_lines(read_table(spark, input_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the long passages each document shares with others, and how much is removed as a copy of earlier ones."""
    cleaned = substring_dedup.drop_repeats(read_table(spark, input_dir, "documents"))
    return cleaned.select(
        "doc_id",
        (F.size("repeats") > 0).alias("has_repeats"),
        F.size("repeats").cast("long").alias("n_repeats"),
        "removed_chars",
        F.sha2("text", 256).alias("kept_sha256"),
        F.to_json("repeats").alias("repeats"),
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted class, and whether its label was held out from training."""
    scored = toxicity.with_toxicity(
        read_table(spark, input_dir, "documents"), toxicity_model(spark, input_dir)
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return prefix trie nodes keyed by smallest ``conv_id`` and depth, with a digest of the ids ending at each."""
    trie = build_trie(turns, conversations)
    return trie.nodes.join(
        digest_members(trie.endings, "node", "conv_id"), "node", "left"
    ).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def source_divergence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per language and source, rank other sources by distance (``pair``) and overrepresented terms (``term``)."""
    profiles = SourceProfiles.count(read_table(spark, input_dir, "documents"))
    pairs = profiles.distances().select(
        "lang", "source", F.lit("pair"), "other", "distance", "rank"
    )
    terms = profiles.distinctive_terms().select(
        "lang", "source", F.lit("term"), "term", "excess", "rank"
    )
    return pairs.union(terms).toDF("lang", "source", "part", "item", "value", "rank")


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's log probability under unigram and trigram models trained on 90% of the corpus."""
    held_out = is_held_out(10)
    model, scores = fit_and_score(
        read_table(spark, input_dir, "documents"), ~held_out, Store.scratch(spark)
    )
    train_tokens = (
        F.lit(model.summary.unigrams.n_tokens).cast("long").alias("train_tokens")
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
