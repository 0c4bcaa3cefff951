"""Count byte-pair encoding (BPE) tokens (Sennrich et al. 2016) without materializing them."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from citydesk.llm import fragments
from citydesk.llm.batches import lengths_to_offsets, make_text_udf


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges of adjacent symbols, applying the lowest-ranked pair first and the leftmost on ties.

    Symbols are stored in a linked list and candidate pairs in a heap, so the cost is ``O(n log n)`` even for very long
    words. A heap entry becomes stale, and is skipped, once either of its symbols has merged with another.
    """
    symbols = ["", *symbols, ""]
    prev_links = list(range(-1, len(symbols)))
    next_links = list(range(1, len(symbols) + 1))
    get_rank = ranks.get
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, zip(symbols, symbols[1:])))
        if rank is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_links[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        prev_idx = prev_links[left]
        next_idx = next_links[right]
        next_links[left], prev_links[next_idx] = next_idx, left
        if (rank := get_rank((symbols[prev_idx], merged))) is not None:
            heappush(heap, (rank, prev_idx))
        if (rank := get_rank((merged, symbols[next_idx]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class TokenCounter:
    """Count tokens for a byte-level BPE tokenizer file, using the normalizer and pre-tokenizer it defines."""

    def __init__(self, path: str):
        self._definition = fragments.read_tokenizer_definition(path)
        config = json.loads(self._definition)
        model = config["model"]
        added_tokens = config["added_tokens"]
        has_exact_added_tokens = not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["normalized"]
            and config["normalizer"]
            for token in added_tokens
        )
        has_plain_merges = not (
            model.get("continuing_subword_prefix") or model.get("ignore_merges")
        )
        if not (
            has_exact_added_tokens
            and has_plain_merges
            and '"ByteLevel"' in json.dumps(config["pre_tokenizer"])
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        self._word_end = model.get("end_of_word_suffix") or ""
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

    @cached_property
    def _memory(self) -> fragments.FragmentCache:
        tokenizer = fragments.load_tokenizer(self._definition)
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str

        def count_fragment_tokens(fragment: str) -> int:
            parts = self._specials.split(fragment)
            n_tokens = len(parts) - 1
            for part in filter(None, parts):
                for word, _ in pre_tokenize(normalize(part)):
                    n_tokens += len(word) - count_merges(
                        [*word[:-1], word[-1] + self._word_end], self._ranks
                    )
            return n_tokens

        return fragments.FragmentCache(
            lambda cache_misses: list(map(count_fragment_tokens, cache_misses)),
            pa.int32(),
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text: the number of initial symbols minus the number of merges."""
        counts, offsets = self._memory.look_up(texts)
        return np.diff(lengths_to_offsets(counts.to_numpy())[offsets])


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, matching the ``tokenizers`` library's count for this file, excluding BOS and EOS tokens.

    A special token in the text counts as one token, and an empty text has none. The file is read on the driver, so
    executors do not need access to it. No shuffle is required.
    """
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(tokenizer_path))

    def count_tokens(texts: pa.Array) -> np.ndarray:
        return counter.value.count(texts)

    return docs.withColumn(
        "n_tokens", make_text_udf(count_tokens, "long", fragments.SLICE_BYTES)("text")
    )
