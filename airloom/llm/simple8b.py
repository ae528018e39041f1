"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of a word select how many equal-width codes are packed into the other 60 bits. A
code is the id plus one. Code 0 is an escape whose id is stored in a separate array, so a rare large
id does not increase its neighbours' bit width. Words never cross a block of ``IDS_PER_BLOCK`` ids,
and each block's word and escape offsets are stored, so blocks are encoded in parallel and can be
decoded independently.
"""

from typing import NamedTuple

import numpy as np

from airloom.llm.arrays import lengths_to_offsets
from airloom.llm.tokenizing import ID_DTYPE

IDS_PER_BLOCK = 1024

# Ids whose code exceeds this bit width are escaped, so any four codes fit in a word.
ESCAPE_BITS = 15

# Codes per word and bits per code, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = 60 // SELECTOR_COUNTS

_BLOCK_END = 255


class PackedIds(NamedTuple):
    """Encoded token ids. Block i's words and escapes are at ``offsets[i]:offsets[i + 1]``."""

    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray


def encode(ids: np.ndarray, escape_bits: int = ESCAPE_BITS) -> PackedIds:
    """Encode unsigned 32-bit ids, greedily packing as many as possible into each word."""
    n_blocks = -(-len(ids) // IDS_PER_BLOCK)
    escape_idx = np.flatnonzero(ids >= 2**escape_bits - 1)
    codes = ids.astype(np.uint64) + 1
    codes[escape_idx] = 0

    # Terminate each block with a sentinel that is too wide to fit in any word.
    block_ends = np.minimum(np.arange(1, n_blocks + 1) * IDS_PER_BLOCK, len(ids))
    widths = np.insert(np.frexp(codes)[1].astype(np.uint8), block_ends, _BLOCK_END)
    codes = np.insert(codes, block_ends, 0)
    block_starts = np.arange(n_blocks + 1) * (IDS_PER_BLOCK + 1)

    best_selectors = _choose_selectors(widths)
    is_word_start = np.zeros(len(codes), bool)
    positions = block_starts[:-1]
    while len(positions):
        is_word_start[positions] = True
        positions = positions + SELECTOR_COUNTS[best_selectors[positions]]
        positions = positions[widths[positions] != _BLOCK_END]
    word_starts = np.flatnonzero(is_word_start)

    selectors = best_selectors[word_starts]
    words = selectors.astype(np.uint64) << 60
    for word_idx, count, width in _group_by_selector(selectors):
        starts = word_starts[word_idx]
        payload = np.zeros(len(word_idx), np.uint64)
        for slot in range(count):
            payload |= codes[starts + slot] << slot * width
        words[word_idx] |= payload
    escape_offsets = np.searchsorted(
        escape_idx, np.arange(n_blocks + 1) * IDS_PER_BLOCK
    )
    return PackedIds(
        words,
        ids[escape_idx],
        np.searchsorted(word_starts, block_starts),
        escape_offsets,
    )


def decode(packed: PackedIds, start_block: int = 0, stop_block: int = -1) -> np.ndarray:
    """Decode the ids in blocks ``[start_block, stop_block)``. Defaults to all blocks."""
    words = packed.words[slice(*packed.word_offsets[[start_block, stop_block]])]
    escapes = packed.escapes[slice(*packed.escape_offsets[[start_block, stop_block]])]
    selectors = (words >> 60).astype(np.uint8)
    offsets = lengths_to_offsets(SELECTOR_COUNTS[selectors])
    codes = np.zeros(offsets[-1], np.uint64)
    for word_idx, count, width in _group_by_selector(selectors):
        starts = offsets[word_idx]
        payload = words[word_idx]
        for slot in range(count):
            codes[starts + slot] = (payload >> slot * width) & (2**width - 1)
    ids = (codes - 1).astype(ID_DTYPE)
    ids[codes == 0] = escapes
    return ids


def _choose_selectors(widths: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most codes into a word starting at each position."""
    best_selectors = np.full(len(widths), len(SELECTOR_COUNTS) - 1, np.uint8)
    max_widths, window_size = widths.copy(), 1
    for selector in reversed(range(len(SELECTOR_COUNTS) - 1)):
        # The count at most doubles at each step, so two overlapping windows cover the next window.
        shift = SELECTOR_COUNTS[selector] - window_size
        window_size = SELECTOR_COUNTS[selector]
        max_widths[:-shift] = np.maximum(max_widths[:-shift], max_widths[shift:])
        best_selectors -= max_widths <= SELECTOR_BIT_WIDTHS[selector].astype(np.uint8)
    return best_selectors


def _group_by_selector(selectors: np.ndarray):
    """Yield (word indices, codes per word, bit width) for each nonzero-width selector in use."""
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(SELECTOR_COUNTS)) * SELECTOR_BIT_WIDTHS
    ):
        yield np.flatnonzero(selectors == selector), int(
            SELECTOR_COUNTS[selector]
        ), int(SELECTOR_BIT_WIDTHS[selector])
