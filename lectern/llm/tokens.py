"""Tokenize text with a published byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
MAX_VOCABULARY_BYTES = 32 << 20

# Pre-tokenization pattern that byte-level BPE uses to split text before applying merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CHUNK_CHARS = 1 << 15


@dataclass(frozen=True)
class Tokenizer:
    """BPE tokenizer with a broadcast vocabulary. The next free id is the end-of-document token."""

    ranks: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Tokenizer":
        """Load and broadcast a ``.tiktoken`` file, which only needs to exist on the driver.

        Defaults to ``DEFAULT_VOCABULARY`` in the ``TOKENIZER_DIR`` directory.
        """
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "Give the path of a .tiktoken vocabulary, or set TOKENIZER_DIR."
            )
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        if file.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{file} is larger than {MAX_VOCABULARY_BYTES} bytes.")
        entries = map(bytes.split, file.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return cls(spark.sparkContext.broadcast(ranks))

    def encoder(self) -> Callable[[str | None], list[int]]:
        """Return a function that encodes text and appends the end token. Call within a task."""
        ranks = self.ranks.value
        bpe = tiktoken.Encoding(
            "bpe",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        end_token = max(ranks.values()) + 1

        def encode(text: str | None) -> list[int]:
            tokens = []
            for chunk in _split_into_chunks(text or ""):
                tokens += bpe.encode_ordinary(chunk)
            tokens.append(end_token)
            return tokens

        return encode


def _split_into_chunks(text: str) -> Iterator[str]:
    """Split text into bounded-size chunks, because the encoder fails on very long pre-tokens.

    Chunks end before a word's leading space, so tokenization is unchanged. A chunk is split at the
    size limit only if it contains no such space.
    """
    start = 0
    while len(text) - start > _CHUNK_CHARS:
        chunk = text[start : start + _CHUNK_CHARS]
        chunk = chunk.rstrip().rpartition(" ")[0] or chunk
        yield chunk
        start += len(chunk)
    yield text[start:]
