"""Encode a chunk of texts as token ids, tokenizing each distinct word only once."""

from __future__ import annotations

from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.words import (
    counts_to_offsets,
    concat_ranges,
    texts_to_bytes,
    bytes_to_texts,
)

_WORDS_PER_CALL = 200
_CACHE_BYTES = 24 * 2**20


class WordwiseEncoder:
    """Caching encoder for a byte-level BPE tokenizer, built from its `tokenizers` JSON definition.

    These tokenizers always place a token boundary between a visible character and a space, so splitting a
    text there and concatenating the ids of the pieces is equivalent to encoding the whole text. The first
    words seen, which include the most frequent ones, are cached for later chunks.
    """

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        splits_at_spaces = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        consumes_spaces = any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
        if tokenizer.normalizer is not None or consumes_spaces or not splits_at_spaces:
            raise ValueError(
                "The tokenizer must be a byte-level BPE that leaves the text as it is."
            )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        byte_lengths = {
            token_id: len(token)
            for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
        }
        byte_lengths |= {
            tokenizer.token_to_id(token.content): len(token.content.encode())
            for token in added_tokens
        }
        self._token_bytes = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(np.int64)
        self._known = (
            pa.array([], pa.large_string()),
            np.zeros(0, "<u4"),
            np.zeros(0, np.int64),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text. Nulls are treated as empty."""
        data, text_offsets = texts_to_bytes(texts)
        is_boundary = _token_boundary_mask(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = bytes_to_texts(data, word_offsets).dictionary_encode()

        indices, ids, counts = self._look_up(words.dictionary)
        codes = indices[words.indices.to_numpy()]
        lengths = counts[codes]
        return (
            ids[concat_ranges(counts_to_offsets(counts)[codes], lengths)],
            counts_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's index in a lookup table, the table's concatenated ids, and its token count per entry."""
        cached_words, cached_ids, cached_counts = self._known
        indices = pc.index_in(words, cached_words).fill_null(-1).to_numpy().copy()
        uncached_words = words.filter(indices < 0)
        indices[indices < 0] = len(cached_words) + np.arange(len(uncached_words))
        ids, counts = map(
            np.concatenate,
            zip((cached_ids, cached_counts), self._encode_each(uncached_words)),
        )
        if cached_words.nbytes < _CACHE_BYTES:
            self._known = pa.concat_arrays([cached_words, uncached_words]), ids, counts
        return indices, ids, counts

    def _encode_each(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word token counts, encoding adjacent words together if no token can span them."""
        data, offsets = texts_to_bytes(words)
        should_split = ~_token_boundary_mask(data)[offsets]
        should_split[::_WORDS_PER_CALL] = True
        strings = bytes_to_texts(data, offsets[should_split]).to_pylist()
        encodings = (
            self._tokenizer.encode_batch_fast([string], add_special_tokens=False)[0]
            for string in strings
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
        )
        return ids, np.diff(
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
        )


def _token_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets that fall between a visible ASCII character and a space."""
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] >= ord("!")) & (data[:-1] <= ord("~"))
    )
    return mask


@cache
def get_cached_encoder(definition: str) -> WordwiseEncoder:
    """Return an encoder that is built once per Python worker and reused across tasks."""
    return WordwiseEncoder(definition)
