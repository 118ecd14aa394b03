"""Vectorized word splitting and hashing that avoids creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lectern.llm.batches import Texts
from lectern.llm.hashing import mix64

_SPACE = ord(" ")

# Translation table that maps non-alphanumeric ASCII characters to spaces.
WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
)


@dataclass(frozen=True)
class Words:
    """64-bit word ``hashes``, with byte offsets (``starts``) and byte ``lengths`` in ``texts``.

    Each text is lowercased and has a newline appended.
    """

    texts: Texts
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, translation_table: bytes = WORD_BYTES) -> "Words":
        """Lowercase the texts, apply ``translation_table``, split on spaces and hash the words."""
        lowercased = pc.utf8_lower(column.cast(pa.string()).fill_null(""))
        texts = Texts.of(pc.binary_join_element_wise(lowercased, "", "\n"))
        data = np.frombuffer(
            texts.data.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        boundaries = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2]
        return cls(texts, starts, lengths, _hash_words(data, starts, lengths))


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash all words eight bytes per pass, so most words need only a few passes."""
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def read_prefixes(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return uint64_windows[starts] << (64 - 8 * np.minimum(lengths, 8)).view(
            np.uint64
        )

    hashes = mix64(read_prefixes(starts, lengths))
    pending = np.flatnonzero(lengths > 8)
    offset = 8
    while len(pending):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending] ^ read_prefixes(starts[pending] + offset, remaining)
        )
        pending = pending[remaining > 8]
        offset = offset + 8
    return hashes
