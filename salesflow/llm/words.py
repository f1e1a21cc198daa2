"""Batch text encoding with a per-worker cache to avoid re-encoding repeated words."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

ID_LIST_TYPE = pa.list_(pa.int32())

_SLICE_SIZE = 8 * 2**20
_MAX_CACHE_BYTES = 96 * 2**20
_WORDS_PER_CALL = 4096


def bounded_slices(
    sizes: np.ndarray | pa.Array, limit: int = _SLICE_SIZE
) -> Iterator[slice]:
    """Split rows into consecutive slices that exceed ``limit`` by at most their last row's size."""
    sizes = np.asarray(sizes, np.int64)
    starts = np.flatnonzero(np.diff((sizes.cumsum() - sizes) // limit, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def sizes_to_offsets(sizes: np.ndarray | pa.Array) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.asarray(sizes).cumsum(dtype=np.int64)])


def as_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View a NumPy array as an Arrow binary array, split at the given element offsets."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def as_contiguous_bytes(values: pa.Array) -> np.ndarray:
    """View a string or binary array as contiguous bytes. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data, np.uint8)[start:end]


def cache_per_worker(
    spark: SparkSession, factory: Callable[[bytes], object], model: bytes
) -> Callable:
    """Return a getter that lazily evaluates ``factory(model)`` once per Python worker.

    The result is cached in the worker's copy of a broadcast variable, so it is released with the job.
    """
    broadcast = spark.sparkContext.broadcast({"model": model})

    def get_or_create() -> object:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["model"])
        return broadcast.value["built"]

    return get_or_create


class WordCache:
    """A memory-bounded cache of token ids by word.

    ``encode_words`` maps a list of words, as bytes, to a list of token ids per word. When the cache
    is full it evicts the newest half, since frequent words tend to appear early. Eviction only
    affects performance: an evicted word is re-encoded on its next use.
    """

    def __init__(self, encode_words: Callable, capacity: int = _MAX_CACHE_BYTES):
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], ID_LIST_TYPE)

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Encode each list of words as a flat list of token ids."""
        words = texts.flatten().cast(pa.binary()).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(sizes_to_offsets(texts.value_lengths())), ids.values
        )

    def _ids_of(self, unique_words: pa.Array) -> pa.ListArray:
        batch_indices = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        encoded = [
            pa.array(
                self._encode_words(misses[start : start + _WORDS_PER_CALL].to_pylist()),
                ID_LIST_TYPE,
            )
            for start in range(0, len(misses), _WORDS_PER_CALL)
        ]
        words = pa.concat_arrays([self._words, misses])
        ids = pa.concat_arrays([self._ids, *encoded])
        num_retained = (
            len(words) // 2
            if words.nbytes + ids.nbytes > self._capacity
            else len(words)
        )
        self._words, self._ids = words[:num_retained], ids[:num_retained]
        return ids.take(cache_indices)
