"""Find word boundaries in the UTF-8 bytes of a text batch, without allocating a string per word."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from airloom.llm.arrays import to_binary_array, lengths_to_offsets, byte_view

# Word delimiters, for use inside a regex character class: space, and tab through carriage return.
WHITE_SPACE = r"\x20\x09-\x0D"


def in_range(data: np.ndarray, first: int | str, last: int | str) -> np.ndarray:
    """Return a mask of the bytes between two byte values or ASCII characters, inclusive."""
    low, high = (
        ord(bound) if isinstance(bound, str) else bound for bound in (first, last)
    )
    return data - np.uint8(low) <= high - low


def is_any_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    """Return a mask of the bytes that match any of a small set of characters."""
    mask = np.zeros(len(data), bool)
    for character in characters:
        mask |= data == character
    return mask


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ``WHITE_SPACE`` bytes."""
    return (data == 0x20) | in_range(data, 0x09, 0x0D)


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII letters (A-Z and a-z)."""
    return in_range(data | 0x20, "a", "z")


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return in_range(data, 0x80, 0xBF)


class Words:
    """Word offsets for a batch of texts. If ``lower`` is set, ASCII letters are lowercased.

    Text i is ``data[text_bounds[i]:text_bounds[i + 1]]`` and has the words ``bounds[i]`` up to
    ``bounds[i + 1]``. Word j is ``data[starts[j]:ends[j]]``.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        data, self.text_bounds = byte_view(texts)
        self.data = (
            data | in_range(data, "A", "Z").view(np.uint8) << 5 if lower else data
        )
        self._in_word = ~is_space(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = self._in_word[1:] & self._in_word[:-1]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the distinct words as bytes."""
        words = to_binary_array(
            self.data[self._in_word], lengths_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def phrases(
        self, start_indices: np.ndarray, stop_indices: np.ndarray
    ) -> Iterator[bytes]:
        """Yield the words in each ``[start, stop)`` index range, joined by single spaces."""
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        is_word_byte = np.ones(offsets[-1], bool)
        is_word_byte[offsets[1:] - 1] = False
        buffer = np.full(offsets[-1], 0x20, np.uint8)
        buffer[is_word_byte] = self.data[self._in_word]
        joined = buffer.tobytes()
        spans = zip(
            memoryview(offsets[start_indices]), memoryview(offsets[stop_indices] - 1)
        )
        return (joined[start:end] for start, end in spans)
