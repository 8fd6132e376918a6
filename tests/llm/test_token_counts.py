import os
import re
import string

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from ballotmill.llm import jobs
from ballotmill.llm.token_counts import (
    UNKNOWN,
    WordPieceTrie,
    count_tokens,
    read_vocabulary,
)
from tests.llm.corpus import to_multiset, documents, get_executed_plan, read_stored_rows

ESCAPED_PUNCTUATION = re.escape(string.punctuation)
PIECE_STRATEGY = st.tuples(
    st.sampled_from(["", "##"]), st.text("abé", min_size=1, max_size=4)
).map("".join)
PIECE_LIST_STRATEGY = st.lists(PIECE_STRATEGY, max_size=40)


def count_greedy_pieces(word, vocabulary):
    start, n_pieces = 0, 0
    while start < len(word):
        match_ends = [
            end
            for end in range(start + 1, len(word) + 1)
            if "##" * (start > 0) + word[start:end] in vocabulary
        ]
        if not match_ends:
            return UNKNOWN
        start, n_pieces = match_ends[-1], n_pieces + 1
    return n_pieces


@settings(max_examples=400)
@given(
    PIECE_LIST_STRATEGY,
    st.booleans(),
    st.lists(st.text("abé", min_size=1, max_size=12), min_size=5),
)
def test_trie_counts_equal_greedy_longest_match_counts(vocabulary, with_letters, words):
    vocabulary = vocabulary + ["a", "b", "##a", "##b"] * with_letters
    trie = WordPieceTrie(vocabulary)
    assert [trie.count(word.encode()) for word in words] == [
        count_greedy_pieces(word, vocabulary) for word in words
    ]


def test_job_matches_wordpiece_tokenizer_without_shuffle(spark, sample):
    vocabulary = read_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_VOCABULARY)
    )
    piece_to_id = {
        piece: token_id
        for token_id, piece in enumerate(["[UNK]", *sorted(set(vocabulary) - {""})])
    }
    model = WordPiece(piece_to_id, unk_token="[UNK]", max_input_chars_per_word=10**6)
    expected = []
    for doc_id, text in read_stored_rows(sample, "documents", "doc_id", "text"):
        words = re.findall(
            rf"[{ESCAPED_PUNCTUATION}]|[^{ESCAPED_PUNCTUATION}\x20\x09-\x0d]+", text
        )
        token_ids = [token.id for word in words for token in model.tokenize(word)]
        expected.append((doc_id, len(words), len(token_ids), token_ids.count(0)))
    result = jobs.token_counts(spark, sample)
    assert to_multiset(result) == to_multiset(expected)
    assert (
        "Exchange" not in get_executed_plan(result)
        and get_executed_plan(result).count("measure(") == 1
    )


def test_handles_edge_case_rows(spark, tmp_path):
    (tmp_path / "pieces.txt").write_text("a\nabc\n##a\n##b\n!\n", encoding="utf-8")
    vocabulary = read_vocabulary(str(tmp_path / "pieces.txt"))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "abc aba!b"),
        (4, "a"),
        (4, "a"),
        (5, "a" * 3_000_000),
    ]
    assert to_multiset(count_tokens(documents(spark, rows), vocabulary)) == to_multiset(
        [
            (1, 0, 0, 0),
            (2, 0, 0, 0),
            (3, 0, 0, 0),
            (None, 4, 6, 1),
            (4, 1, 1, 0),
            (4, 1, 1, 0),
            (5, 1, 3_000_000, 0),
        ]
    )
    assert to_multiset(count_tokens(documents(spark, rows[:2]), [])) == to_multiset(
        [(1, 0, 0, 0), (2, 0, 0, 0)]
    )
    assert not to_multiset(count_tokens(documents(spark, []), vocabulary))
