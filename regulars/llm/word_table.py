"""Per-task cache of token ids, so each distinct word is encoded only once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from regulars.llm.batches import TokenizedTexts, offsets, chunk_slices

MAX_BYTES = 64 << 20


class WordTokenCache:
    """Cache of token ids by word, cleared once it exceeds ``MAX_BYTES``.

    ``encode`` maps an array of uncached words to their lists of token ids. The ``closing`` ids are
    appended to each text.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], closing: Sequence[int] = ()
    ) -> None:
        self._encode = encode
        self._closing = list(closing)
        self._forget()

    def ids(self, texts: TokenizedTexts) -> Iterator[pa.Array]:
        """Yield the token ids in chunks, with one list per text."""
        cache_indices = self._learn(texts.vocabulary.cast(pa.string()))
        text_offsets = offsets(texts.lengths)
        for chunk in chunk_slices(len(texts.lengths)):
            word_indices = cache_indices[
                texts.codes[text_offsets[chunk.start] : text_offsets[chunk.stop]]
            ]
            lengths = texts.lengths[chunk]
            ids = self._ids.take(np.insert(word_indices, np.cumsum(lengths), 0))
            yield pa.ListArray.from_arrays(
                ids.offsets.take(offsets(lengths + 1)), ids.values
            )

    def _forget(self) -> None:
        """Reset the cache. Index 0 is a null sentinel that holds the closing ids."""
        self._words = pa.nulls(1, pa.string())
        self._ids = pa.array([self._closing], pa.list_(pa.int32()))

    def _learn(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the cache indices of an array of distinct words, adding misses in sorted order."""
        if self._words.nbytes + self._ids.nbytes > MAX_BYTES:
            self._forget()
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.zeros(len(vocabulary), np.int32)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        misses = np.flatnonzero(cache_indices == 0)
        if len(misses):
            misses = misses[pc.sort_indices(vocabulary.take(misses))]
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = vocabulary.take(misses)
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, self._encode(new_words)])
        return cache_indices
