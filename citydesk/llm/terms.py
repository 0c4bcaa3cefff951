"""Tokenize texts into the exact terms used for corpus statistics."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text to pre-aggregate at a time before shuffling the counts.
SLAB_BYTES = 2**24


class Terms(NamedTuple):
    """Dictionary-encoded term occurrences, in order. ``text`` indexes the texts and ``code`` indexes ``distinct``."""

    text: np.ndarray
    code: np.ndarray
    distinct: pa.Array


def split_terms(texts: pa.Array, separators: bytes = b"") -> Terms:
    """Split texts on ASCII whitespace and the ASCII ``separators``, lowercasing only A to Z."""
    lowered = pc.ascii_lower(texts)
    _, offsets, data = lowered.buffers()
    if separators and data:
        translated = pa.py_buffer(
            data.to_pybytes().translate(
                bytes.maketrans(separators, b" " * len(separators))
            )
        )
        lowered = pa.Array.from_buffers(
            lowered.type,
            len(lowered),
            [None, offsets, translated],
            offset=lowered.offset,
        )
    terms = _encode_terms(pc.ascii_split_whitespace(lowered))
    pa.default_memory_pool().release_unused()
    return terms


def _encode_terms(tokens: pa.ListArray) -> Terms:
    is_term = pc.greater(pc.binary_length(tokens.flatten()), 0)
    encoded = tokens.flatten().filter(is_term).dictionary_encode()
    text_idx = pc.list_parent_indices(tokens).filter(is_term)
    return Terms(
        text_idx.to_numpy(),
        encoded.indices.to_numpy().astype(np.int64),
        encoded.dictionary,
    )
