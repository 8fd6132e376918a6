import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ballotmill.llm import jobs
from ballotmill.llm.decontamination import (
    LeakCriteria,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    smith_waterman,
)
from tests.llm.corpus import (
    to_multiset,
    documents,
    generate_words,
    generate_text,
    read_stored_rows,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def compute_reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            scores[i, j] = max(
                0,
                scores[i - 1, j - 1] + (2 if a == b else -1),
                scores[i - 1, j] - 1,
                scores[i, j - 1] - 1,
            )
    return scores.max()


@settings(max_examples=300)
@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 4), max_size=25)
)
def test_smith_waterman_matches_reference_implementation(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == compute_reference_alignment_score(item, passage)
        == compute_reference_alignment_score(item, passage[start:end])
    )


def test_job_flags_exactly_the_documents_containing_benchmark_items(spark, sample):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize(text) for (text,) in read_stored_rows(sample, "benchmark", "text")
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in read_stored_rows(sample, "documents", "doc_id", "text")
    }
    expected = to_multiset(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    )
    assert (
        to_multiset(
            jobs.decontamination(spark, sample).select("doc_id", "contaminated")
        )
        == expected
    )
    assert any(is_leak for _, is_leak in expected)


def test_flags_edited_and_frequent_items_but_not_shared_phrases(spark):
    rng = random.Random(9)
    item = generate_words(rng, 40)
    frequent_item = generate_text(rng, 20)
    variants = {
        1: " ".join(item).upper().replace(" ", ",\N{EM DASH}"),
        2: " ".join("other" if i % 4 == 3 else word for i, word in enumerate(item)),
        3: " ".join(
            f"{word} extra" if i % 5 == 4 else word for i, word in enumerate(item)
        ),
        4: " ".join(word for i, word in enumerate(item) if i % 6 != 5),
        5: " ".join(item[20:33]),
        6: " ".join(item[20:27]),
        7: " ".join(rng.sample(item, 40)),
    }
    rows = [
        (doc_id, f"{generate_text(rng, 200)} {text} {generate_text(rng, 200)}")
        for doc_id, text in variants.items()
    ]
    rows += [(doc_id, f"{doc_id} {frequent_item}") for doc_id in range(100, 400)]
    items = documents(spark, [(1, " ".join(item)), (2, frequent_item)], ITEMS_SCHEMA)
    flagged_df = flag_contaminated(
        documents(spark, rows), items, LeakCriteria(rare_count=2)
    )
    rows_by_id = {row.doc_id: row for row in flagged_df.collect()}
    assert {doc_id for doc_id, row in rows_by_id.items() if not row.contaminated} == {
        6,
        7,
    }
    assert (
        rows_by_id[1][2:] == (1, 1, 1.0, 200, 40)
        and rows_by_id[2].similarity == (2 * 30 - 9) / 80
    )


@pytest.mark.parametrize("n_copies", [101, 2000])
def test_finds_partial_and_edited_leaks_regardless_of_document_frequency(
    spark, n_copies
):
    rng = random.Random(11)
    items = [generate_words(rng, 40) for _ in range(3)]
    # Synthetic passages: an excerpt, a copy with every fourth word replaced, and a phrase too short to be a leak.
    passages = [
        items[0][20:33],
        ["other" if i % 4 == 3 else word for i, word in enumerate(items[1])],
        items[2][20:27],
    ]
    texts = [
        f"{generate_text(rng, 5)} {' '.join(passage)} {generate_text(rng, 5)}"
        for passage in passages
        for _ in range(n_copies)
    ]
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        documents(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA),
    )
    assert to_multiset(leaks_df.select("key.doc_id", "item_id")) == to_multiset(
        (doc_id, doc_id // n_copies) for doc_id in range(2 * n_copies)
    )


@pytest.mark.parametrize(
    "rule",
    [LeakCriteria(), LeakCriteria(rare_count=0)],
    ids=["default", "nothing rare"],
)
def test_find_leaks_matches_brute_force_alignment(spark, rule):
    rng = random.Random(12)
    vocabulary = sorted(set(generate_words(rng, 60)))
    weights = [1 / rank for rank in range(1, 61)]

    def sample_words(n):
        return rng.choices(vocabulary, weights[: len(vocabulary)], k=n)

    # Synthetic noise: random word deletions, substitutions and insertions.
    def apply_random_edits(words, edit_rate):
        choices = (
            (
                [[], sample_words(1), [word, *sample_words(1)]]
                if rng.random() < edit_rate
                else [[word]]
            )
            for word in words
        )
        return [word for choice in choices for word in rng.choice(choice)]

    items = [sample_words(n) for n in (3, 5, 8, 12, 17, 25, 40, 59)]
    texts = [
        sample_words(n % 90)
        + apply_random_edits(rng.choice(items), rng.random() * 0.8)
        + sample_words(n % 70)
        for n in range(400)
    ]
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := smith_waterman(np.array(item), np.array(text))[0])
        >= min(max(len(item), 16), 2 * len(item), 26)
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    leaks_df = find_leaks(
        docs, documents(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA), rule
    )
    assert len(expected) > 100 and to_multiset(
        leaks_df.select("key.doc_id", "item_id", "score")
    ) == to_multiset(expected)


def test_finds_leaks_without_shared_trigrams_or_whitespace(spark):
    rng = random.Random(13)
    short_item = generate_words(rng, 37)
    long_item = generate_words(rng, 49)
    # Synthetic texts: random Chinese characters, and copies with every third or second word replaced.
    cjk_text = "".join(map(chr, rng.sample(range(0x4E00, 0x9F00), 40)))
    texts = [
        " ".join("other" if i % 3 == 2 else word for i, word in enumerate(short_item)),
        " ".join("other" if i % 2 else word for i, word in enumerate(long_item)),
        f"{cjk_text[:20]}\N{FULLWIDTH COMMA}{cjk_text[20:]}",
        cjk_text[:15],
    ]
    items = documents(
        spark,
        enumerate([" ".join(short_item), " ".join(long_item), cjk_text[10:30]]),
        ITEMS_SCHEMA,
    )
    leaks_df = find_leaks(documents(spark, enumerate(texts)), items)
    assert to_multiset(
        leaks_df.select("key.doc_id", "item_id", "score")
    ) == to_multiset([(0, 0, 38), (1, 1, 26), (2, 2, 40)])


def test_handles_nulls_duplicates_and_extreme_text_lengths(spark):
    rng = random.Random(10)
    item = generate_text(rng, 20)
    items = [
        (7, item),
        (7, item),
        (8, item),
        (None, "four words no more"),
        (1, None),
        (2, ""),
        (3, "too short"),
    ]
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, "too short"),
            (4, item),
            (4, item),
            (4, "same id, clean text"),
        ],
        *[
            (None, "Four words: no more."),
            (5, "four words no less"),
            (6, f"{generate_text(rng, 400_000)} {item} {item}"),
        ],
    ]
    docs = documents(spark, rows)
    items = documents(spark, items, ITEMS_SCHEMA)
    clean_result = (False, 0, None, None, None, None)
    assert to_multiset(flag_contaminated(docs, items)) == to_multiset(
        [(doc_id, *clean_result) for doc_id in (1, 2, 3, 4, 5)]
        + [(4, True, 2, 7, 1.0, 0, 20)] * 2
        + [(None, True, 1, None, 1.0, 0, 4), (6, True, 2, 7, 1.0, 400_000, 20)]
    )
    clean_df = drop_contaminated(docs, items)
    assert clean_df.dtypes == docs.dtypes and to_multiset(
        clean_df.select("doc_id")
    ) == to_multiset([doc_id] for doc_id in (1, 2, 3, 4, 5))


def test_handles_empty_corpus_or_empty_benchmark(spark):
    assert not to_multiset(
        flag_contaminated(
            documents(spark, []), documents(spark, [(1, "a b c")], ITEMS_SCHEMA)
        )
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, "a b c")]), documents(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
