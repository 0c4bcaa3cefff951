"""Pack documents into training sequences that each follow a target mixture of sources.

Each source is a token queue of its documents in seeded random order. The deficit round-robin scheduler in
:mod:`citydesk.llm.round_robin` fills one sequence per round, so each matches every source's share to within about two
tokens, and all but the last are full. Source sizes stay in a table, and each document only looks up its source's row.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from citydesk.llm import fragments, round_robin
from citydesk.llm.batches import (
    binary_array,
    map_slices,
    lengths_to_offsets,
    ranges,
    make_text_udf,
)
from citydesk.llm.tables import with_lookup_columns, stored, working_tables
from citydesk.operators.lookup import look_up
from citydesk.operators.reshape import create_literal_table

SEQUENCE_LENGTH = 1024

_TOKENS_PER_BLOCK = 2**24


class _TokenEncoder:
    """Encodes texts as binary token ids, using uint16 if all ids fit and uint32 otherwise."""

    def __init__(self, path: str, end_id: int):
        self._definition = fragments.read_tokenizer_definition(path)
        self._end_id = end_id
        max_token_id = max(
            end_id, *fragments.load_tokenizer(self._definition).get_vocab().values()
        )
        self.dtype = "<u2" if max_token_id < 2**16 else "<u4"

    @cached_property
    def _memory(self) -> fragments.FragmentCache:
        tokenizer = fragments.load_tokenizer(self._definition)

        def encode(cache_misses: list[str]) -> pa.Array:
            ids = [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    cache_misses, add_special_tokens=False
                )
            ]
            flat_ids = np.fromiter(chain.from_iterable(ids), self.dtype)
            return binary_array(flat_ids, lengths_to_offsets(list(map(len, ids)))).cast(
                pa.binary()
            )

        return fragments.FragmentCache(encode, pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self._memory.look_up(texts)
        concatenated = pc.binary_join(pa.ListArray.from_arrays(offsets, ids), b"")
        return pc.binary_join_element_wise(
            concatenated, np.array(self._end_id, self.dtype).tobytes(), b""
        )


def _queue_key(weights: Mapping[str | None, float] | None) -> Column:
    """Return the source prefixed with ``=``. Null sources and those missing from ``weights`` share the empty key."""
    has_own_queue = (
        F.lit(True)
        if weights is None
        else F.col("source").isin([name for name in weights if name is not None])
    )
    return F.coalesce(F.when(has_own_queue, F.concat(F.lit("="), "source")), F.lit(""))


def _build_queue_schedule(
    queued: DataFrame, weights: Mapping[str | None, float] | None
) -> tuple[DataFrame, int]:
    """Return the materialized schedule for all queues and the total token count."""
    spark = queued.sparkSession
    with working_tables(spark) as keep:
        sizes = keep(queued.groupBy("queue").agg(F.sum("doc_tokens").alias("n_tokens")))
        allocations = sizes.selectExpr(
            "queue", "0L AS base", "0L AS n_earlier", "n_tokens"
        )
        if weights is not None:
            lengths = dict(sizes.collect())
            if "" in lengths and None not in weights:
                raise ValueError(
                    "Some sources have no weight. Give them one together, under the key None."
                )
            queue_weights = {
                "" if name is None else f"={name}": weight
                for name, weight in weights.items()
            }
            allocations = create_literal_table(
                spark,
                list(round_robin.allocate_tokens(lengths, queue_weights)),
                round_robin.ALLOCATION_SCHEMA,
            )
        return (
            stored(round_robin.build_schedule(allocations, keep)),
            sizes.agg(F.sum("n_tokens")).first()[0] or 0,
        )


def _preceding_tokens(window: WindowSpec) -> Column:
    return F.sum("doc_tokens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("doc_tokens")


def _assign_blocks(queued: DataFrame, n_tokens: int) -> DataFrame:
    """Add ``block`` and the salt column ``lane``, which split each queue into task-sized partitions.

    Duplicate rows have the same random sort key (``draw``) and so the same block. If they would exceed the block size,
    they are salted by input partition (``origin``). The salted partitions are adjacent and hold identical rows, so the
    output does not depend on the input partitioning.
    """
    block_bits = max(10, math.ceil(math.log2(n_tokens / _TOKENS_PER_BLOCK + 1)))
    tokens_per_key = queued.groupBy("draw").agg(F.sum("doc_tokens").alias("n_tokens"))
    hot_keys = stored(
        tokens_per_key.filter(F.col("n_tokens") > _TOKENS_PER_BLOCK).select("draw")
    )
    salt = F.shiftleft(F.hash("draw", "source").cast("long"), 32) + F.col("origin") + 1

    def get_partition_columns(hot_key: Column) -> dict[str, Column]:
        return {
            "block": F.shiftright("draw", 64 - block_bits),
            "lane": F.when(hot_key.isNotNull(), salt).otherwise(0),
        }

    return with_lookup_columns(
        queued, F.col("draw"), hot_keys, get_partition_columns
    ).drop("origin")


def _with_queue_positions(docs: DataFrame) -> DataFrame:
    """Add ``first``, the token offset in the queue. The prefix sum runs per block so no task holds a whole source."""
    partition_cols = ["queue", "block", "lane"]
    block_totals = docs.groupBy(partition_cols).agg(
        F.sum("doc_tokens").alias("doc_tokens")
    )
    block_start = _preceding_tokens(
        Window.partitionBy("queue").orderBy("block", "lane")
    )
    block_offsets = stored(
        block_totals.select(*partition_cols, block_start.alias("first"))
    )
    offset_in_block = _preceding_tokens(
        Window.partitionBy(partition_cols).orderBy("draw", "doc_id", "source", "ids")
    )
    return look_up(docs, block_offsets, partition_cols).withColumn(
        "first", F.col("first") + offset_in_block
    )


def pack_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = SEQUENCE_LENGTH,
    weights: Mapping[str | None, float] | None = None,
    cycle_sequences: int = 1,
    end_id: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece a position in a sequence.

    Every token, including the ``end_id`` appended to each text, belongs to exactly one piece. The output has only these
    columns: ``doc_id`` and ``source``; ``start`` and ``length`` within the document's ``doc_tokens`` tokens;
    ``sequence_id`` and the ``offset`` within that sequence; and the token ``ids`` as little-endian uint32 values.

    ``weights`` sets the target proportions by ``source``, with the key ``None`` covering all unlisted sources. Data is
    never upsampled or dropped to meet them: when a source is exhausted, its share is redistributed to the others. By
    default the targets are the corpus's own proportions, for any number of sources, so they hold through to the end.
    Raising ``cycle_sequences`` produces longer pieces, and the mixture then holds over that many sequences.

    An empty text is encoded as the single token ``end_id``. Rows with duplicate or null ids are packed too.
    """
    if min(sequence_length, cycle_sequences, *(weights or {}).values()) <= 0:
        raise ValueError("Lengths and weights must be positive.")
    encoder = docs.sparkSession.sparkContext.broadcast(
        _TokenEncoder(tokenizer_path, end_id)
    )
    dtype = np.dtype(encoder.value.dtype)

    def encode(texts: pa.Array) -> pa.Array:
        return encoder.value.encode(texts)

    tokenized = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        F.spark_partition_id().alias("origin"),
        make_text_udf(encode, "binary", fragments.SLICE_BYTES)("text").alias("ids"),
    )
    encoded = stored(
        tokenized.withColumn(
            "doc_tokens", (F.length("ids") / dtype.itemsize).cast("long")
        )
    )
    queued = encoded.withColumn("queue", _queue_key(weights))
    schedule, total_tokens = _build_queue_schedule(queued, weights)

    def split_into_pieces(batch: pa.RecordBatch) -> list:
        queue_offset = batch["first"].to_numpy()
        n_tokens = batch["doc_tokens"].to_numpy()
        doc_idx, length, position = round_robin.place(
            batch["phases"], queue_offset, n_tokens, sequence_length * cycle_sequences
        )
        first_sequence = position // sequence_length
        span_idx, sequence_id = ranges(
            first_sequence,
            (position + length - 1) // sequence_length - first_sequence + 1,
        )
        offset = np.maximum(position[span_idx] - sequence_id * sequence_length, 0)
        length = (
            np.minimum(
                (position + length)[span_idx] - sequence_id * sequence_length,
                sequence_length,
            )
            - offset
        )
        doc_idx = doc_idx[span_idx]
        bounds = lengths_to_offsets(length)
        ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), dtype).astype("<u4")
        start = bounds[:-1] - lengths_to_offsets(n_tokens)[doc_idx]
        doc_columns = batch["doc_id"].take(doc_idx), batch["source"].take(doc_idx)
        return [
            *doc_columns,
            start,
            length,
            n_tokens[doc_idx],
            sequence_id,
            offset,
            binary_array(ids, bounds),
        ]

    positioned = _with_queue_positions(_assign_blocks(queued, total_tokens)).drop(
        "draw", "block", "lane"
    )
    scheduled = with_lookup_columns(
        positioned, F.col("queue"), schedule, lambda match: {"phases": match["phases"]}
    ).drop("queue")
    piece_schema = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return map_slices(
        scheduled,
        split_into_pieces,
        f"doc_id long, source string, {piece_schema}",
        sized_by="ids",
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into sequences with the columns ``sequence_id``, ``n_tokens`` and ``input_ids``.

    A sequence is padded to ``sequence_length`` unless its token count is a power of two.
    """

    def unpack_and_pad(batch: pa.RecordBatch) -> list:
        sequences = [
            np.frombuffer(ids, "<u4").astype(np.int64)
            for ids in batch["ids"].to_pylist()
        ]
        pad_lengths = [
            0 if len(ids).bit_count() == 1 else sequence_length - len(ids)
            for ids in sequences
        ]
        padded = [
            np.append(ids, np.full(n, pad_id)) for ids, n in zip(sequences, pad_lengths)
        ]
        return [batch["sequence_id"], list(map(len, sequences)), padded]

    concatenated = pieces.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids")
    )
    return map_slices(
        concatenated,
        unpack_and_pad,
        "sequence_id long, n_tokens long, input_ids array<long>",
        sized_by="ids",
    )
