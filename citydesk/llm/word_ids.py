"""Encode a corpus as token ids, replacing each word with its frequency rank in a vocabulary of any size.

Documents are batched into *slabs*, each with a local vocabulary of its distinct words. Only the local vocabularies are
counted and looked up, so a word is shuffled once per slab regardless of its frequency. The global vocabulary remains a
table, sharded by word hash, and a slab's words for one shard are shuffled as a single row.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.llm.batches import (
    Record,
    arrow_schema,
    binary_array,
    map_large_rows,
    map_slices,
    lengths_to_offsets,
    iter_records,
    run_starts,
    sanitize_text,
)
from citydesk.llm.ngram_shards import (
    pack_columns,
    sort_order,
    unpack_columns,
    query_shards,
)
from citydesk.llm.tables import LARGE_ROWS, Materializer, stored, working_tables
from citydesk.llm.terms import SLAB_BYTES, split_terms
from citydesk.operators.lookup import look_up
from citydesk.operators.ranking import running_totals
from citydesk.sources.store import Store

# Token ids for start-of-text padding, out-of-vocabulary words and the most frequent word.
START, UNKNOWN, FIRST_WORD = range(3)
# End-of-text token. Real words are never empty, so it cannot collide with one.
END = ""

# Bytes of word data that count as one row when sizing shards, so long words do not produce oversized shards.
_BYTES_PER_ROW = 16
_SLAB_SCHEMA = "first_row long, doc_ids array<long>, is_training array<boolean>, lengths array<long>, tokens binary"
_LOCAL_VOCAB_SCHEMA = "n_rows long, words binary, counts binary"
_SHARDED_WORDS_SCHEMA = (
    "shard long, n_rows long, slab long, words string, places binary, counts binary"
)
_WORD_COUNTS_SCHEMA = "shard long, place long, word string, count long"
_WORD_IDS_SCHEMA = "slab long, places binary, ids binary"


def _concat_words(words: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return the size in equivalent rows and the space-joined string for each slice of ``words``."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, words), pa.scalar(" ", words.type)
    )
    return pc.binary_length(joined).to_numpy() // _BYTES_PER_ROW + 1, joined


def _decode_integers(
    column: pa.Array | pa.ChunkedArray, dtype: str = "<i4"
) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).astype(np.int64)


def _tokenize_slab(batch: pa.RecordBatch) -> list:
    text_idx, local_ids, distinct_words = split_terms(batch["text"])
    n_words = np.bincount(text_idx, minlength=len(batch))
    tokens = np.insert(local_ids, lengths_to_offsets(n_words)[1:], len(distinct_words))
    words = pa.concat_arrays([distinct_words, pa.array([END], distinct_words.type)])
    is_training_token = np.repeat(
        batch["is_training"].to_numpy(zero_copy_only=False), n_words + 1
    )
    counts = np.bincount(tokens[is_training_token], minlength=len(words))
    batch_offsets = np.array([0, len(batch)])
    doc_columns = [
        pa.ListArray.from_arrays(batch_offsets, column)
        for column in (batch["doc_id"], batch["is_training"], n_words + 1)
    ]
    return [
        batch["row"][:1],
        *doc_columns,
        [pack_columns([tokens])],
        *_concat_words(words, lengths_to_offsets([len(words)])),
        [pack_columns([counts])],
    ]


def split_into_slabs(docs: DataFrame, is_training: Column) -> DataFrame:
    """Tokenize documents into slabs, where ``tokens`` index the slab's ``words`` and ``counts`` cover training documents.

    A slab's documents are numbered consecutively from ``first_row``. The numbering is stable only once materialized.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long"),
        F.coalesce(is_training, F.lit(False)).alias("is_training"),
        sanitize_text().alias("text"),
    )
    return map_slices(
        texts,
        _tokenize_slab,
        f"{_SLAB_SCHEMA}, {_LOCAL_VOCAB_SCHEMA}",
        slice_bytes=SLAB_BYTES,
    )


def _shard_words(slabs: DataFrame, n_shards: int) -> DataFrame:
    """Hash-partition each slab's words into one row per shard, with their local vocabulary indices and counts."""

    def partition_words(slab: Record) -> list:
        words = slab["words"].split(b" ")
        shard_ids = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % n_shards
        local_ids = sort_order(shard_ids)
        starts = run_starts(shard_ids[local_ids])
        offsets = np.append(starts, len(words))
        n_rows, joined = _concat_words(
            pa.array(words, pa.string()).take(local_ids), offsets
        )
        binary_columns = (
            binary_array(column.astype("<i4"), offsets)
            for column in (local_ids, unpack_columns(slab["counts"])[0][local_ids])
        )
        return [
            shard_ids[local_ids[starts]],
            n_rows,
            np.full(len(starts), slab["first_row"]),
            joined,
            *binary_columns,
        ]

    return map_large_rows(
        slabs.select("first_row", "words", "counts"),
        partition_words,
        _SHARDED_WORDS_SCHEMA,
    )


def _sum_word_counts(partial_counts: list[pa.Table]) -> pa.Table:
    """Sum the partial counts by word, dropping words whose total is zero."""
    entries = pa.concat_tables(partial_counts)
    encoded = entries["word"].combine_chunks().dictionary_encode()
    counts = np.bincount(
        encoded.indices.to_numpy(), entries["count"].to_numpy()
    ).astype(np.int64)
    return pa.table({"word": encoded.dictionary, "count": counts}).filter(counts > 0)


def _rank_words(
    sharded_words: DataFrame, rows_per_shard: int, keep: Materializer
) -> DataFrame:
    """Assign word ids by descending count. Shards sort locally, so the global ranking needs only their count histograms."""
    schema = arrow_schema(_WORD_COUNTS_SCHEMA)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts, n_unmerged = [], 0
        for batch in batches:
            counts = _decode_integers(batch["counts"])
            partial_counts.append(
                pa.table(
                    {
                        "word": pc.split_pattern(batch["words"], " ").flatten(),
                        "count": counts,
                    }
                )
            )
            if (n_unmerged := n_unmerged + len(counts)) > 2 * rows_per_shard:
                partial_counts = [_sum_word_counts(partial_counts)]
                n_unmerged = 0
        words = _sum_word_counts(partial_counts).sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        shard_ids = np.full(len(words), batch["shard"][0].as_py())
        yield from pa.table(
            [shard_ids, np.arange(len(words)), *words.columns], schema=schema
        ).to_batches()

    word_counts = keep(
        sharded_words.select("shard", "words", "counts")
        .groupBy("shard")
        .applyInArrow(count_words, _WORD_COUNTS_SCHEMA)
    )
    count_histogram = keep(
        word_counts.groupBy("shard", "count").agg(
            F.count("*").alias("n"), F.min("place").alias("first")
        )
    )
    ranked = running_totals(
        count_histogram,
        [F.desc("count"), "shard"],
        ["n"],
        largest_group=count_histogram.count(),
    )
    id_offsets = keep(
        ranked.selectExpr(
            "shard", "count", f"{FIRST_WORD} + n_so_far - n - first AS shift"
        )
    )
    return look_up(word_counts, id_offsets, ["shard", "count"]).selectExpr(
        "shard", "word", "count", "place + shift AS id"
    )


@dataclass(frozen=True)
class Vocabulary:
    """A sharded ``table`` of training words, with ``word``, ``shard``, ``count`` and an ``id`` ranked by descending count."""

    table: DataFrame
    n_shards: int
    rows_per_shard: int

    @classmethod
    def learn(
        cls, slabs: DataFrame, store: Store, rows_per_shard: int, keep: Materializer
    ) -> tuple[Vocabulary, DataFrame]:
        """Build and save a vocabulary from materialized slabs. Also return the slabs encoded as by :meth:`number`."""
        n_rows = slabs.agg(F.sum("n_rows")).first()[0] or 0
        n_shards = max(
            math.ceil(n_rows / rows_per_shard),
            store.spark.sparkContext.defaultParallelism,
        )
        store.write_settings(
            "vocabulary_shards",
            {"n_shards": n_shards, "rows_per_shard": rows_per_shard},
        )
        with working_tables(store.spark, **LARGE_ROWS) as materialize_temp:
            sharded_words = materialize_temp(_shard_words(slabs, n_shards))
            with working_tables(
                store.spark, compression="zstd"
            ) as materialize_ranking, store.new_version("vocabulary") as path:
                table = stored(
                    _rank_words(sharded_words, rows_per_shard, materialize_ranking),
                    path,
                    compression="zstd",
                )
            vocabulary = cls(table, n_shards, rows_per_shard)
            return vocabulary, keep(
                vocabulary._renumber(slabs, sharded_words, materialize_temp)
            )

    @classmethod
    def load(cls, store: Store) -> Vocabulary:
        return cls(store.read("vocabulary"), **store.read_settings("vocabulary_shards"))

    def number(self, slabs: DataFrame, keep: Materializer) -> DataFrame:
        """Encode the ``tokens`` of materialized slabs as vocabulary ids and materialize the result."""
        with working_tables(slabs.sparkSession, **LARGE_ROWS) as materialize_temp:
            return keep(
                self._renumber(
                    slabs,
                    materialize_temp(_shard_words(slabs, self.n_shards)),
                    materialize_temp,
                )
            )

    def _renumber(
        self, slabs: DataFrame, sharded_words: DataFrame, keep: Materializer
    ) -> DataFrame:
        schema = arrow_schema(_WORD_IDS_SCHEMA)

        def look_up_word_ids(
            shard_id: int, vocab_shard: pa.Table, queries: pa.Table
        ) -> pa.Table:
            words = pc.split_pattern(queries["words"].combine_chunks(), " ")
            vocab_idx = (
                pc.index_in(words.flatten(), vocab_shard["word"].combine_chunks())
                .fill_null(-1)
                .to_numpy()
            )
            ids = binary_array(
                np.append(vocab_shard["id"].to_numpy(), UNKNOWN)[vocab_idx],
                words.offsets.to_numpy(),
            )
            return pa.table([queries["slab"], queries["places"], ids], schema=schema)

        def remap_tokens(slab: pa.Table, slab_word_ids: pa.Table) -> pa.Table:
            [row] = iter_records(slab.select(["tokens"]))
            ids = _decode_integers(slab_word_ids["ids"], "<i8")[
                sort_order(_decode_integers(slab_word_ids["places"]))
            ]
            return slab.drop_columns("tokens").append_column(
                "tokens", pa.array([pack_columns([ids[unpack_tokens(row)]])])
            )

        word_ids = query_shards(
            self.table.drop("count"),
            sharded_words.drop("counts"),
            look_up_word_ids,
            _WORD_IDS_SCHEMA,
            self.rows_per_shard,
            keep,
        )
        grouped_slabs = slabs.drop("n_rows", "words", "counts").groupBy("first_row")
        return grouped_slabs.cogroup(keep(word_ids).groupBy("slab")).applyInArrow(
            remap_tokens, _SLAB_SCHEMA
        )


def unpack_tokens(slab: Record) -> np.ndarray:
    """Return the concatenated tokens of a slab's documents."""
    return unpack_columns(slab["tokens"])[0]


def extract_ngrams(slab: Record, order: int) -> list[np.ndarray]:
    """Return the n-gram ending at each token of a slab as ``order`` columns, left-padding each text with ``START``."""
    columns = [unpack_tokens(slab)]
    doc_starts = lengths_to_offsets(slab["lengths"])[:-1]
    while len(columns) < order:
        columns.insert(0, np.roll(columns[0], 1))
        columns[0][doc_starts] = START
    return columns
