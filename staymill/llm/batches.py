"""Apply vectorised functions to whole texts in size-bounded chunks."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20


def sanitise_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD. All operators read text this way."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Split rows into slices that exceed `chunk_bytes` by at most one text. Texts are never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    boundaries = np.flatnonzero(np.diff(chunk_ids)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def chunked_text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Wrap `func` in an Arrow UDF. `func` maps a chunk of texts and any extra columns to one value per row."""

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk] for column in columns))
            for chunk in chunks(columns[0], chunk_bytes)
        )
        return pa.concat_arrays(list(results))

    # Spark would inline a deterministic UDF into every filter on its result and evaluate it twice.
    udf = F.arrow_udf(apply, return_type).asNondeterministic()
    return lambda text, *extra_cols: udf(sanitise_text(text), *extra_cols)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. The input must be sorted by the numeric column `key`."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of a string or binary array and its value offsets, including the end offset."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from `data` and its value `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment. Segments may be empty."""
    return np.diff(offsets_from_sizes(values)[offsets])


def records(fields: Mapping[str, np.ndarray | pa.Array]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lists_by_row(
    values: pa.Array, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into one list per row. The values must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )
