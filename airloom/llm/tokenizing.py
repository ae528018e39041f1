"""Encode whole documents as token ids, using a vocabulary file of the ``tokenizers`` library."""

import json
import os
import re
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from airloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    byte_view,
    concat_ranges,
)
from airloom.llm.words import in_range, is_ascii_letter, is_space

# Storage type of token ids in binary columns.
ID_DTYPE = np.dtype("<u4")

_FRAGMENTS_PER_CALL = 256

# Fragment cache limit. A full cache takes about 20 MB per Python worker.
_REMEMBERED_FRAGMENTS = 500_000


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class DocumentEncoder:
    """Encodes each text as token ids, without special tokens, and appends ``end_id``.

    The fixed-size vocabulary file is broadcast, so executors need no local copy.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        self._definition = spark.sparkContext.broadcast(
            Path(tokenizer_file).read_text("utf-8")
        )
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text."""
        ids, offsets = _load_tokenizer(self._definition.value).encode(texts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


class _BatchTokenizer:
    """Produces the same ids as ``Tokenizer``, but caches fragments and encodes only cache misses.

    A byte-level BPE never merges across the end of a run of letters, nor a visible character with
    whitespace after it, so texts are split at those boundaries. Other tokenizers get whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self._known = pa.array([], pa.large_binary())
        self._known_ids = np.zeros(0, ID_DTYPE)
        self._known_bounds = np.zeros(1, np.int64)
        self._token_bytes = None
        if _is_plain_byte_level(config):
            token_to_id = {**config["model"]["vocab"], **self._added}
            self._token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int64)
            self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = byte_view(texts)
        if self._token_bytes is None:
            ids = [
                self._ids([text])
                for text in _decode_strings(to_binary_array(data, text_offsets))
            ]
            return np.fromiter(chain.from_iterable(ids), ID_DTYPE), lengths_to_offsets(
                list(map(len, ids))
            )
        split_offsets = self._safe_cuts(data, text_offsets)
        fragments = to_binary_array(data, split_offsets).dictionary_encode()
        cache_indices = self._remember(fragments.dictionary)[
            fragments.indices.to_numpy()
        ]
        starts = self._known_bounds[cache_indices]
        lengths = self._known_bounds[cache_indices + 1] - starts
        token_offsets = lengths_to_offsets(lengths)[
            np.searchsorted(split_offsets, text_offsets)
        ]
        return self._known_ids[concat_ranges(starts, lengths)], token_offsets

    def _remember(self, fragments: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct fragment, encoding and caching any misses."""
        if len(self._known) > _REMEMBERED_FRAGMENTS:
            # Frequent fragments tend to appear early, so keep the older half and evict the rest.
            self._known = self._known[: _REMEMBERED_FRAGMENTS // 2]
            self._known_bounds = self._known_bounds[: len(self._known) + 1]
            self._known_ids = self._known_ids[: self._known_bounds[-1]]
        input_indices = pc.index_in(self._known, fragments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(fragments), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        cache_misses = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        ids, offsets = self._encode_fragments(_decode_strings(cache_misses))
        self._known = pa.concat_arrays([self._known, cache_misses])
        self._known_bounds = np.append(
            self._known_bounds, len(self._known_ids) + offsets[1:]
        )
        self._known_ids = np.append(self._known_ids, ids)
        return cache_indices

    def _safe_cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_letter = is_ascii_letter(data)
        ends_visible_char = in_range(data, "!", "~")
        # Lead bytes C3 to DF start the code points U+00C0 to U+07FF, none of which is whitespace.
        ends_visible_char[1:] |= in_range(data[:-1], 0xC3, 0xDF)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        is_boundary[1:-1] |= ends_visible_char[:-1] & is_space(data[1:])
        for added_token in self._added:
            for match in re.finditer(re.escape(added_token), memoryview(data)):
                is_boundary[match.start() + 1 : match.end()] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_fragments(self, fragments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each fragment.

        Tokens cover every byte exactly once, so the offsets follow from their byte lengths.
        """
        id_batches = map(self._ids, batched(fragments, _FRAGMENTS_PER_CALL))
        ids = np.fromiter(chain.from_iterable(id_batches), ID_DTYPE)
        byte_offsets = lengths_to_offsets(
            [len(fragment.encode()) for fragment in fragments]
        )
        return ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), byte_offsets
        )

    def _ids(self, fragments) -> list[int]:
        options = {"is_pretokenized": True, "add_special_tokens": False}
        return self._tokenizer.encode_batch_fast([fragments], **options)[0].ids


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> _BatchTokenizer:
    # Disable tokenizer threads, since Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return _BatchTokenizer(definition)


def _decode_strings(values: pa.Array) -> list[str]:
    return [
        value.decode(errors="replace")
        for value in values.to_numpy(zero_copy_only=False)
    ]


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    context_flags = ("lstrip", "rstrip", "single_word")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(pre_tokenizers.ByteLevel.alphabet())
        and not any(
            token[flag] for token in config["added_tokens"] for flag in context_flags
        )
    )
