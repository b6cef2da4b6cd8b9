"""Word-level tokenization cache. Words repeat across a corpus, so most words in a batch are already cached."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm.ragged import Ragged, sizes_to_offsets

# A worker clears its cache when it would exceed this many words, so it adapts to a change of source or language.
REMEMBERED_WORDS = 1 << 17
MAX_CACHED_WORD_LENGTH = 64

_EMPTY_CACHE = pa.array([], pa.binary()), Ragged(
    np.empty(0, np.int32), sizes_to_offsets([])
)


class WordTokenCache:
    """A bounded cache mapping short words to their token IDs for a single tokenizer."""

    def __init__(self) -> None:
        self._remembered = _EMPTY_CACHE

    def encode(
        self,
        words: Ragged,
        text_offsets: np.ndarray,
        encode_words: Callable[[Ragged], Ragged],
    ) -> Ragged:
        """Return the token IDs of texts split into words. Only distinct cache misses are passed to ``encode_words``."""
        (cached_words, cached_ids), batch_words = (
            self._remembered,
            words.strings().dictionary_encode(),
        )
        # Build the hash table on the batch, which has far fewer words than the cache.
        batch_indices = (
            pc.index_in(cached_words, batch_words.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(batch_words.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = Ragged.of_bytes(
            batch_words.dictionary.filter(cache_indices < 0).to_pylist()
        )
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(misses))

        new_ids = encode_words(misses)
        cacheable = np.flatnonzero(misses.sizes <= MAX_CACHED_WORD_LENGTH)
        updated_cache = pa.concat_arrays(
            [cached_words, misses.strings().take(cacheable)]
        ), cached_ids.followed_by(new_ids.take(cacheable))
        self._remembered = (
            updated_cache
            if len(cached_words) + len(cacheable) <= REMEMBERED_WORDS
            else _EMPTY_CACHE
        )
        return Ragged(
            cache_indices[batch_words.indices.to_numpy()], text_offsets
        ).replaced_by(cached_ids.followed_by(new_ids))
