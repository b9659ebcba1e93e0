"""Memoize expensive per-word computations in each Python worker."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyrail.llm.workers import release_memory

MAX_CACHE_BYTES = 32 << 20
_WORD_BATCH_SIZE = 4096


def slices(values: pa.Array, sizes: pa.Array, target_size: int) -> Iterator[pa.Array]:
    """Yield consecutive slices whose ``sizes`` sum to about ``target_size``. An oversized value starts a new slice."""
    slice_ids = np.cumsum(sizes.to_numpy(), dtype=np.int64) // target_size
    starts = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist()]
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


class WordCache:
    """Cache of ``compute`` results per word, stored in two Arrow arrays that use a fraction of a dict's memory.

    Above ``max_bytes``, the newer half is evicted. Frequent words tend to appear early, so they stay cached.
    """

    def __init__(
        self,
        compute: Callable[[str], object],
        value_type: pa.DataType,
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = pa.array([], value_type)

    def values_of(self, words: pa.Array) -> pa.Array:
        release_memory()
        dict_encoded = words.cast(pa.string()).dictionary_encode()
        distinct = dict_encoded.dictionary
        # Probe the batch's small dictionary with the cached words to avoid building a hash table of the whole cache.
        batch_indices = (
            pc.index_in(self._words, value_set=distinct).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct), -1, np.int32)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(distinct.take(misses))
        values = self._values.take(cache_indices).take(dict_encoded.indices)
        while self._words.nbytes + self._values.nbytes > self._max_bytes and len(
            self._words
        ):
            half = len(self._words) // 2
            self._words, self._values = self._words[:half], self._values[:half]
        return values

    def _learn(self, words: pa.Array) -> None:
        batches = (
            words[start : start + _WORD_BATCH_SIZE]
            for start in range(0, len(words), _WORD_BATCH_SIZE)
        )
        new_values = [
            pa.array(map(self._compute, batch.to_numpy(False)), self._values.type)
            for batch in batches
        ]
        self._words, self._values = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays([self._values, *new_values])
