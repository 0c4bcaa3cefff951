"""Cache tokenization so that each distinct word in a corpus is tokenized once rather than on every occurrence.

A byte-level BPE tokenizer never merges across the start of a whitespace run, or from a letter into a period or comma.
Texts can therefore be split at these boundaries into *fragments* whose concatenated tokens equal the whole text's.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from citydesk.llm.batches import binary_array, lengths_to_offsets

SLICE_BYTES = 3 * 2**20

_REMEMBERED_BYTES = 2**25
_REMEMBERED_LENGTH = 40
# Synthetic text that covers every type of fragment boundary.
_PROBE = "It's a test.\n\nThey'll see,  won't they?\n 12 345,6 end. É x\ta.b,c \n!\n"


def tokenizer_path(name: str) -> str:
    """Return the path of ``name`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding. Parallelism defaults to off to leave cores for other tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer's JSON, raising ``ValueError`` unless it is a deterministic BPE unaffected by fragmenting."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    tokenizer = load_tokenizer(definition)
    probe = _PROBE + "".join(
        f"a {token['content']} b{token['content']}." for token in config["added_tokens"]
    )
    fragments = split(pa.array([probe]))[0].to_pylist()
    probe_tokens, *fragment_tokens = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in (probe, *fragments)
    ]
    if (
        config["model"].get("type") != "BPE"
        or config["model"].get("dropout")
        or probe_tokens != sum(fragment_tokens, [])
    ):
        raise ValueError(
            f"{path} is not a deterministic BPE tokenizer that splits words at white space."
        )
    return definition


def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into fragments, returning a flat fragment array and each text's offsets into it."""
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    data = np.frombuffer(b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8)
    # Mark the last byte of each character that is visible ASCII or in U+00C0 to U+07FF, a range with no whitespace.
    is_visible = (data > ord(" ")) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible[:-1] & is_space[1:]) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary)
    return binary_array(data, starts).view(pa.large_string()), np.searchsorted(
        starts, text_offsets
    )


class FragmentCache:
    """Size-bounded cache of ``compute`` results for short fragments, backed by Arrow arrays."""

    def __init__(self, compute: Callable[[list[str]], list], value_type: pa.DataType):
        self._compute = compute
        self._value_type = value_type
        self._known = pa.schema(
            {"fragment": pa.string(), "value": value_type}
        ).empty_table()

    def _learn(self, fragments: pa.Array) -> pa.ChunkedArray:
        batches = (
            fragments[start : start + 1024].to_pylist()
            for start in range(0, len(fragments), 1024)
        )
        values = pa.chunked_array(map(self._compute, batches), self._value_type)
        new_entries = pa.table([fragments, values], schema=self._known.schema)
        cacheable = new_entries.filter(
            pc.less_equal(pc.binary_length(fragments), _REMEMBERED_LENGTH)
        )
        # Frequent words tend to be cached early, so evict the newer half when the cache is full.
        retained = (
            self._known
            if self._known.nbytes < _REMEMBERED_BYTES
            else self._known[: len(self._known) // 2]
        )
        self._known = pa.concat_tables([retained, cacheable.combine_chunks()])
        return values

    def look_up(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of the texts' fragment values and each text's offsets into it."""
        pa.default_memory_pool().release_unused()
        fragments, offsets = split(texts)
        encoded = fragments.cast(pa.string()).dictionary_encode()
        dictionary_indices = pc.index_in(self._known["fragment"], encoded.dictionary)
        hits = dictionary_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(encoded.dictionary)), hits)
        cached = self._known["value"].filter(dictionary_indices.is_valid())
        computed = self._learn(encoded.dictionary.take(misses))
        values = pa.chunked_array(
            [*cached.chunks, *computed.chunks], self._value_type
        ).combine_chunks()
        return (
            values.take(np.argsort(np.append(hits, misses))).take(encoded.indices),
            offsets,
        )
