"""Helpers for processing Arrow batches in bounded-size chunks within a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# Sized so that working arrays with a few values per input byte fit in the CPU cache.
_SLICE_BYTES = 1 << 17


@dataclass(frozen=True)
class Texts:
    """Texts in one contiguous UTF-8 buffer: text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def bytes_left(self) -> np.ndarray:
        """Return the distance from each byte to the end of its text."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.data)
        )


def slice_by_text_size(
    batches: Batches, target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices whose total ``text`` size is at most ``target_bytes`` plus one document."""
    for batch in batches:
        text_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(text_sizes, dtype=np.int64) - text_sizes) // target_bytes
        for start, end in pairwise(run_bounds(slice_ids)):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Batches, *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete groups with their bounds. The input must be sorted by ``keys``."""

    def get_group_bounds(batch: pa.RecordBatch) -> np.ndarray:
        return run_bounds(*[batch[key].to_numpy() for key in keys])

    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = get_group_bounds(batch)[-2]
        if last_group_start or (
            pending and any(pending[-1][key][0] != batch[key][0] for key in keys)
        ):
            complete_groups = pa.concat_batches(
                [*pending, batch.slice(0, last_group_start)]
            )
            yield complete_groups, get_group_bounds(complete_groups)
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        complete_groups = pa.concat_batches(pending)
        yield complete_groups, get_group_bounds(complete_groups)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def append_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Return a new batch with ``columns`` appended."""
    return pa.record_batch(
        [*batch.columns, *columns.values()], [*batch.schema.names, *columns]
    )
