"""Run a ``tokenizers`` tokenizer once per distinct word instead of once per occurrence."""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.batches import get_bytes_and_offsets

BLOCK_BYTES = 6 << 20
MEMO_BYTES = 64 << 20
WORDS_PER_CALL = 256

# UTF-8 lead bytes of control characters and all Unicode whitespace.
_WHITESPACE_LEAD_BYTES = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_PROBE_TEXT = "It's one, two.  Três\n\n 4.5 ways... (don't,stop) "


class Words(NamedTuple):
    """A batch of texts as a dictionary-encoded word sequence, where each word is an index into ``distinct``."""

    distinct: pa.Array
    sequence: pa.Array
    text_starts: np.ndarray

    def convert(
        self,
        func: Callable[[list[str]], list[list]],
        item_type: pa.DataType,
        cache: list,
    ) -> pa.LargeListArray:
        """Apply ``func`` to the distinct words in batches and return one list of items per word.

        Results are stored in ``cache`` for later calls until it reaches ``MEMO_BYTES``. Frequent words tend to appear
        early, before the cache fills up.
        """
        list_type = pa.large_list(item_type)
        cached = pa.Table.from_batches(
            cache, pa.schema({"word": self.distinct.type, "items": list_type})
        )
        word_indices = pc.index_in(cached["word"], value_set=self.distinct)
        hit_indices = word_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(self.distinct)), hit_indices)

        new_words = self.distinct.take(miss_indices)
        batches = (
            new_words.slice(start, WORDS_PER_CALL).to_pylist()
            for start in range(0, len(new_words) or 1, WORDS_PER_CALL)
        )
        new_items = pa.concat_arrays(
            [pa.array(func(batch), list_type) for batch in batches]
        )
        if (
            len(new_words)
            and cached.nbytes + new_words.nbytes + new_items.nbytes <= MEMO_BYTES
        ):
            cache.append(pa.record_batch([new_words, new_items], cached.schema))
        cached_items = cached["items"].filter(word_indices.is_valid())
        return pa.concat_arrays([*cached_items.chunks, new_items]).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

    def spell(self, word_values: pa.LargeListArray) -> tuple[np.ndarray, np.ndarray]:
        """Expand each distinct word's values into a flat array in text order and return it with per-text offsets."""
        expanded = word_values.take(self.sequence)
        return expanded.values.to_numpy(), expanded.offsets.to_numpy()[self.text_starts]


def split_words(texts: pa.Array) -> Words:
    """Split texts at pre-tokenizer boundaries: before a word's leading space, and between a letter and a period or comma."""
    data, offsets = get_bytes_and_offsets(texts)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[spaces[~_WHITESPACE_LEAD_BYTES[data[1:][spaces]]]] = True
    is_boundary[punctuation[np.char.isalpha(data[punctuation - 1].view("S1"))]] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    ).dictionary_encode()
    return Words(words.dictionary, words.indices, np.searchsorted(boundaries, offsets))


def encode_texts(
    tokenizer: Tokenizer, cache: list, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts without adding special tokens and return the concatenated token ids with per-text offsets."""

    def encode_words(word_batch: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                word_batch, add_special_tokens=False
            )
        ]

    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Spark already runs one task per core.
    words = split_words(texts)
    return words.spell(words.convert(encode_words, pa.uint32(), cache))


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a JSON file with truncation and padding disabled.

    Relative paths are resolved against ``$TOKENIZER_DIR``. The file only needs to exist on the driver. Raises
    ``ValueError`` if the tokenizer produces tokens that cross word boundaries.
    """
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ.get("TOKENIZER_DIR", ""), path)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = _PROBE_TEXT.join(
        [
            "",
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
            "",
        ]
    )
    word_by_word_ids, _ = encode_texts(tokenizer, [], pa.array([probe]))
    if (
        word_by_word_ids.tolist()
        != tokenizer.encode(probe, add_special_tokens=False).ids
    ):
        raise ValueError(f"{path} does not tokenize word by word.")
    return tokenizer


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer with an empty cache. Each Python worker populates its own copy and reuses it across tasks."""
    return spark.sparkContext.broadcast((load_tokenizer(path), []))
