import random
from collections import defaultdict
from fractions import Fraction

import pytest

from ballotmill.llm import candidates, jaccard_join, jobs, key_filter, verification
from ballotmill.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    to_multiset,
    documents,
    generate_words,
    generate_text,
    read_stored_rows,
)


def brute_force_jaccard_clusters(rows, n, threshold):
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    doc_words = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[start : start + n])
            for start in range(max(len(words) - n + 1, bool(words)))
        }
        for words in doc_words
    ]
    adjacency = defaultdict(list)
    for i, a in enumerate(shingle_sets):
        for j, b in enumerate(shingle_sets[:i]):
            passes_length_filter = denominator * min(len(a), len(b)) >= numerator * max(
                len(a), len(b), 1
            )
            if passes_length_filter and (denominator + numerator) * len(
                a & b
            ) >= numerator * (len(a) + len(b)):
                adjacency[i].append(j)
                adjacency[j].append(i)
    components = {}
    for start in range(len(rows)):
        if start not in components:
            components[start] = component = [start]
            for node in component:
                unvisited = [
                    neighbour
                    for neighbour in adjacency[node]
                    if neighbour not in components
                ]
                components.update(dict.fromkeys(unvisited, component))
                component += unvisited
    for node, (doc_id, _) in enumerate(rows):
        member_ids = [
            rows[member][0]
            for member in components[node]
            if rows[member][0] is not None
        ]
        yield doc_id, len(shingle_sets[node]), min(member_ids, default=None), len(
            adjacency[node]
        )


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def crowded_rows():
    """Generate tight and loose near-duplicate clusters, plus shared-passage, sliding-window and short small-vocabulary texts."""
    rng = random.Random(4)
    tight_template, loose_template, passage, chain_words = (
        generate_words(rng, n) for n in (150, 60, 50, 200)
    )
    texts = [
        apply_random_edits(rng, tight_template, rng.choice([0, 1, 1, 1, 2, 5, 9]))
        for _ in range(200)
    ]
    texts += [
        apply_random_edits(rng, loose_template, rng.randint(1, 6)) for _ in range(150)
    ]
    texts += [
        " ".join(passage + generate_words(rng, rng.randint(1, 30))) for _ in range(200)
    ]
    texts += [" ".join(chain_words[start : start + 40]) for start in range(0, 160, 3)]
    texts += [
        " ".join(rng.choices("abcdefghijklmn", k=rng.randint(1, 18)))
        for _ in range(300)
    ]
    return list(enumerate(rng.sample(texts, len(texts))))


def test_job_matches_brute_force(spark, sample):
    expected = brute_force_jaccard_clusters(
        read_stored_rows(sample, "documents", "doc_id", "text"), 3, 0.9
    )
    assert to_multiset(jobs.jaccard_join(spark, sample)) == to_multiset(expected)


@pytest.mark.parametrize(
    "n, threshold, filter_bytes", [(1, 0.8, 16), (3, 0.75, 1 << 20)]
)
def test_finds_all_pairs_with_neighbourhoods_small_blocks_and_saturated_filter(
    spark, monkeypatch, crowded_rows, n, threshold, filter_bytes
):
    monkeypatch.setattr(candidates, "SECOND_UNIT_PRICE", 1)
    monkeypatch.setattr(verification, "BLOCK_SETS", 32)
    monkeypatch.setattr(key_filter, "MAX_FILTER_BYTES", filter_bytes)
    result = find_near_duplicate_groups(documents(spark, crowded_rows), n, threshold)
    assert to_multiset(result) == to_multiset(
        brute_force_jaccard_clusters(crowded_rows, n, threshold)
    )


def test_shared_passage_yields_no_candidates_and_tight_cluster_yields_no_block_pairs(
    spark, monkeypatch
):
    rng = random.Random(5)
    passage = generate_text(rng, 60)
    template = generate_text(rng, 120)
    rows = [(n, f"{passage} {generate_text(rng, 60)}") for n in range(500)] + [
        (n, f"{template} {n}") for n in range(500, 3000)
    ]
    captured = {}

    def spy_on(module, name):
        original = getattr(module, name)
        monkeypatch.setattr(
            module, name, lambda *args: captured.setdefault(name, original(*args))
        )

    spy_on(jaccard_join, "candidate_lists")
    spy_on(verification, "_partner_blocks")
    result = find_near_duplicate_groups(documents(spark, rows)).select(
        "component_id", "n_links"
    )
    assert to_multiset(result) == to_multiset(
        [(n, 0) for n in range(500)] + [(500, 2499)] * 2500
    )
    assert captured["candidate_lists"].select("set_id").distinct().count() == 2500
    assert captured["_partner_blocks"].isEmpty()


def test_handles_edge_case_rows(spark):
    rng = random.Random(6)
    long_text = generate_text(rng, 200_000)
    nine_word_text = generate_text(rng, 9)
    rows = [
        *[(1, None), (2, ""), (3, " \n"), (3, " \n")],
        *[(4, "Two words"), (5, "two\tWORDS"), (6, "two"), (7, "É"), (8, "é")],
        *[(9, "a repeated row")] * 2,
        *[(None, "no id"), (None, "two words"), (4, "the same id")],
        *[
            (10, nine_word_text),
            (11, nine_word_text.rpartition(" ")[0]),
            (12, long_text),
            (-1, f"{long_text} and more"),
        ],
    ]
    docs = documents(spark, rows)
    assert to_multiset(find_near_duplicate_groups(docs)) == to_multiset(
        brute_force_jaccard_clusters(rows, 5, 0.8)
    )
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.dtypes == docs.dtypes
    assert to_multiset(deduplicated_docs.select("doc_id")) == to_multiset(
        [n] for n in (1, 2, 3, 3, 4, 6, 7, 8, 9, None, 4, 10, -1)
    )


def test_handles_empty_input(spark):
    assert not to_multiset(find_near_duplicate_groups(documents(spark, [])))
