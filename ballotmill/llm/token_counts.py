"""Count greedy WordPiece tokens without materialising them.

Longest-match tokenisation normally backtracks after every piece. A trie with failure links reads each byte
once instead (Song et al., "Fast WordPiece Tokenization", 2021). Since only the count is needed, each link
stores the number of pieces it emits rather than the pieces themselves.
"""

import string
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotmill.functions.batches import split_into_blocks, limit_arrow_batch_size
from ballotmill.llm.blocks import (
    WordCache,
    Words,
    shift_mask,
    flatten_bytes,
    byte_mask,
    cache_per_worker,
    segment_sums,
)
from ballotmill.llm.texts import WHITESPACE, text_or_empty

CONTINUATION_PREFIX = "##"
UNKNOWN = 0

_WORD_START, _INSIDE_WORD, _NO_LINK = 0, 1, -1
_SENTENCEPIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` per row, using a WordPiece ``vocabulary``.

    Words are split on ASCII whitespace, and each ASCII punctuation mark is a separate word. A word that
    cannot be tokenised counts as one unknown token. There is no limit on word length. Null or empty texts have
    zero counts; duplicate rows and null ids are processed normally. No shuffle is needed, and only the vocabulary
    is broadcast.
    """
    limit_arrow_batch_size(docs.sparkSession)
    get_trie = cache_per_worker(docs.sparkSession, WordPieceTrie, list(vocabulary))

    @F.arrow_udf("n_words bigint, n_tokens bigint, n_unknown bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_pieces = WordCache(
            lambda uncached_words: map(get_trie().count, uncached_words)
        )
        for texts in split_into_blocks(batches):
            words = _split_words_and_punctuation(texts)
            n_pieces = np.array(count_pieces(words.distinct), np.int64)[words.codes]
            n_unknown = segment_sums(n_pieces == UNKNOWN, words.offsets)
            counts = [
                np.diff(words.offsets),
                segment_sums(n_pieces, words.offsets) + n_unknown,
                n_unknown,
            ]
            yield pa.StructArray.from_arrays(
                counts, ["n_words", "n_tokens", "n_unknown"]
            )

    return docs.select(
        "doc_id", count_tokens_udf(text_or_empty()).alias("counts")
    ).select("doc_id", "counts.*")


def read_vocabulary(path: str) -> list[str]:
    """Read a WordPiece vocabulary (one piece per line), or convert a SentencePiece ``.model`` to that notation.

    SentencePiece marks word-initial pieces. Its single-character pieces are also allowed to start a word.
    """
    if Path(path).suffix != ".model":
        return Path(path).read_text(encoding="utf-8").split("\n")
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(model.vocab_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]
    wordpieces = [
        piece[1:] if piece[0] == _SENTENCEPIECE_SPACE else CONTINUATION_PREFIX + piece
        for piece in pieces
    ]
    return wordpieces + [piece for piece in pieces if len(piece) == 1]


class WordPieceTrie:
    """A byte trie of the vocabulary, with separate roots for word-initial and continuation pieces."""

    def __init__(self, vocabulary: Iterable[str]):
        pieces = set(map(_piece_root_and_bytes, filter(None, vocabulary)))
        prefixes = {
            (root, piece[:end])
            for root, piece in pieces
            for end in range(1, len(piece) + 1)
        }
        states = {(_WORD_START, b""): _WORD_START, (_INSIDE_WORD, b""): _INSIDE_WORD}
        self._edges = {}
        self._links = [_NO_LINK, _NO_LINK]
        self._popped = [0, 0]

        # Failure links always point to a shorter prefix, so build the shortest prefixes first.
        for root, prefix in sorted(prefixes, key=lambda node: len(node[1])):
            parent = states[root, prefix[:-1]]
            byte = prefix[-1]
            states[root, prefix] = self._edges[parent << 8 | byte] = len(states)
            if (root, prefix) in pieces:
                failure_link, pop_count = _INSIDE_WORD, 1
            else:
                failure_link, pop_count = self._read(
                    self._links[parent], self._popped[parent], prefix[-1:]
                )
            self._links.append(failure_link)
            self._popped.append(pop_count)

    def count(self, word: bytes) -> int:
        """Return the number of longest-match pieces in ``word``, or ``UNKNOWN`` if it cannot be tokenised."""
        state, n_pieces = self._read(_WORD_START, 0, word)
        while state not in (_INSIDE_WORD, _NO_LINK):
            state, n_pieces = self._links[state], n_pieces + self._popped[state]
        return UNKNOWN if state == _NO_LINK else n_pieces

    def _read(self, state: int, n_pieces: int, data: bytes) -> tuple[int, int]:
        get_transition = self._edges.get
        failure_links = self._links
        pop_counts = self._popped
        for byte in data:
            while not (next_state := get_transition(state << 8 | byte)):
                if state == _NO_LINK:
                    return _NO_LINK, 0
                state, n_pieces = failure_links[state], n_pieces + pop_counts[state]
            state = next_state
        return state, n_pieces


def _piece_root_and_bytes(piece: str) -> tuple[int, bytes]:
    if piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX:
        return _INSIDE_WORD, piece.removeprefix(CONTINUATION_PREFIX).encode()
    return _WORD_START, piece.encode()


def _split_words_and_punctuation(texts: pa.Array) -> Words:
    data, offsets = flatten_bytes(texts)
    is_space = byte_mask(data, WHITESPACE.encode())
    is_punctuation = byte_mask(data, string.punctuation.encode())
    return Words.cut(
        data, offsets, ~is_space, is_punctuation | shift_mask(is_space | is_punctuation)
    )
