"""Executor-side tokenisation with the ``tokenizers`` library, caching token ids per distinct word."""

import string
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from ballotmill.llm.blocks import (
    WordCache,
    Words,
    shift_mask,
    to_binary_array,
    flatten_bytes,
    byte_mask,
    lengths_to_offsets,
)

_WORDS_PER_CALL = 256


class TextEncoder:
    """Produces the same ids as running the tokenizer on whole texts, without adding special tokens."""

    def __init__(self, tokenizer_json: str, id_type: np.dtype):
        self._id_type = id_type
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._ids_of = None
        if _supports_wordwise_encoding(tokenizer):
            self._ids_of = WordCache(
                partial(_encode_words, tokenizer, _bytes_per_id(tokenizer), id_type)
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offsets into it."""
        if not self._ids_of:
            return _encode_texts(self._tokenizer, self._id_type, texts.to_pylist())
        data, offsets = flatten_bytes(texts)
        words = Words.cut(data, offsets, np.ones(len(data), bool), _word_breaks(data))
        ids, word_offsets = flatten_bytes(
            pa.array(self._ids_of(words.distinct), pa.large_binary()).take(words.codes)
        )
        return (
            ids.view(self._id_type),
            word_offsets[words.offsets] // self._id_type.itemsize,
        )


def _encode_texts(
    tokenizer: Tokenizer, id_type: np.dtype, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    # Encode one text per call so the library only uses the single core allocated to the task.
    ids = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    return np.fromiter(chain.from_iterable(ids), id_type), lengths_to_offsets(
        list(map(len, ids))
    )


def _encode_words(
    tokenizer: Tokenizer,
    bytes_per_id: np.ndarray,
    id_type: np.dtype,
    words: list[bytes],
) -> np.ndarray:
    """Return the packed token ids of each word.

    Words whose boundaries are preserved by concatenation are encoded in one call, then split by byte length.
    """
    data = b"".join(words)
    offsets = lengths_to_offsets(list(map(len, words)))
    can_concat = _word_breaks(np.frombuffer(data, np.uint8))[offsets[:-1]]
    can_concat[::_WORDS_PER_CALL] = False
    texts = [
        data[start:end].decode()
        for start, end in pairwise([*offsets[:-1][~can_concat], len(data)])
    ]
    ids, _ = _encode_texts(tokenizer, id_type, texts)
    return to_binary_array(
        ids, np.searchsorted(lengths_to_offsets(bytes_per_id[ids]), offsets)
    ).to_numpy(zero_copy_only=False)


def _bytes_per_id(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length. Byte-level tokens use one character per byte; added tokens are literal text."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _word_breaks(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the byte-level pre-tokenizer splits regardless of context.

    These are whitespace after a known non-whitespace character, and any of ``.,;:!?`` after an ASCII letter.
    """
    follows_non_space = shift_mask(byte_mask(data, range(0x21, 0x7F))) | shift_mask(
        byte_mask(data, range(0xC3, 0xE0)), 2
    )
    follows_letter = shift_mask(byte_mask(data, string.ascii_letters.encode()))
    return (
        byte_mask(data, b" \n") & follows_non_space
        | byte_mask(data, b".,;:!?") & follows_letter
    )


def _supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether tokenisation is byte-for-byte lossless and unaffected by splitting at ``_word_breaks``."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    if (
        tokenizer.normalizer
        or not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        or not isinstance(model, models.BPE)
    ):
        return False
    incompatibilities = [not pre_tokenizer.use_regex, pre_tokenizer.add_prefix_space]
    incompatibilities += [
        model.dropout,
        model.continuing_subword_prefix,
        model.end_of_word_suffix,
    ]
    incompatibilities += [
        model.token_to_id(byte) is None for byte in pre_tokenizer.alphabet()
    ]
    for token in tokenizer.get_added_tokens_decoder().values():
        breaks = _word_breaks(np.frombuffer(token.content.encode(), np.uint8))
        incompatibilities += [
            token.lstrip,
            token.rstrip,
            token.single_word,
            breaks.any(),
        ]
    return not any(incompatibilities)
