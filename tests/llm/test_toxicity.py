import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ballotmill.llm import jobs
from ballotmill.llm.subsequences import SubsequenceKernel
from ballotmill.llm.toxicity import (
    drop_toxic,
    score_sentences,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import (
    to_multiset,
    documents,
    get_executed_plan,
    generate_text,
    read_stored_rows,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"

# The insults and the surrounding sentences are synthetic test data.
INSULTS = ["blockhead", "nincompoop", "dunderpate"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(15)
    labels = [(n, int(n % 4 == 0)) for n in range(600)]
    rows = [
        (
            n,
            f"{generate_text(rng, 5)} {rng.choice(INSULTS) if toxic else 'well'} {generate_text(rng, 5)}.",
        )
        for n, toxic in labels
    ]
    rows += [(600, None), (601, ""), (None, "no id"), (602, "no label"), rows[0]]
    labels += [(600, 1), (601, 1), (None, 1), (602, None), (603, 1), labels[0]]
    return train_toxicity_model(
        documents(spark, rows), documents(spark, labels, LABELS_SCHEMA), n_landmarks=200
    )


def test_kernel_gram_matrix_and_projection_match_brute_force():
    rng = random.Random(16)
    terms = [bytes(rng.choices(b"abcd", k=rng.randint(3, 16))) for _ in range(25)]

    def extract_features(term):
        weights = Counter()
        for positions in combinations(range(len(term)), 3):
            weights[bytes(term[position] for position in positions)] += 0.6 ** (
                positions[-1] - positions[0] - 2
            )
        norm = np.linalg.norm(list(weights.values()))
        return Counter(
            {subsequence: weight / norm for subsequence, weight in weights.items()}
        )

    vectors = list(map(extract_features, terms))
    expected = np.array(
        [
            [sum(a[subsequence] * b[subsequence] for subsequence in a) for b in vectors]
            for a in vectors
        ]
    )
    kernel = SubsequenceKernel.for_terms(terms, order=3, decay=0.6)
    coefficients = np.linspace(-1, 2, 10)
    assert kernel.gram(terms, terms[:10]) == pytest.approx(expected[:, :10], abs=1e-5)
    weight_table = kernel.weight_table(terms[:10], coefficients)
    assert kernel.project(terms, weight_table) == pytest.approx(
        expected[:, :10] @ coefficients, abs=1e-4
    )


def test_job_is_accurate_on_held_out_documents(spark, large_sample):
    true_labels = dict(read_stored_rows(large_sample, "labels", "doc_id", "toxic"))
    result = jobs.toxicity(spark, large_sample)
    rows = result.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    )
    assert (
        confusion_matrix[1, 1]
        > 0.85 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        and confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]
    )
    assert (
        "Exchange" not in get_executed_plan(result)
        and get_executed_plan(result).count("toxicity(") == 1
    )


def test_detects_obfuscated_insults(spark, model):
    rng = random.Random(17)
    obfuscated = [
        "BLOCKHEAD",
        "b l o c k h e a d",
        "b.l.o.c.k-head!",
        "blocxkhead",
        "nincoompooop",
        "dunder7pate",
    ]
    benign = ["header", "income", "under"]
    rows = [
        (n, f"{generate_text(rng, 4)} {word} {generate_text(rng, 4)}")
        for n, word in enumerate(obfuscated + benign)
    ]
    result = score_toxicity(documents(spark, rows), model).select("doc_id", "predicted")
    assert to_multiset(result) == to_multiset(
        (n, int(n < len(obfuscated))) for n, _ in rows
    )


def test_detects_split_insults_within_but_not_across_texts(model):
    split_insults = [
        f"well {insult[:position]} {insult[position:]} well"
        for insult in INSULTS
        for position in range(1, len(insult))
    ]
    isolated_fragments = [
        "well dunde",
        "rpate well",
        "dunde",
        "",
        None,
        "rpate",
        "dunde well rpate",
    ]
    (scores,) = model.scores([pa.array(split_insults + isolated_fragments)])
    assert [score >= 0.7 for score in scores.to_pylist()] == [True] * len(
        split_insults
    ) + [False] * len(isolated_fragments)


@pytest.mark.parametrize("texts", [[None], ["", "?"], ["well"], ["", "well", ""]])
def test_handles_batch_without_adjacent_words(model, texts):
    (scores,) = model.scores([pa.array(texts, pa.string())])
    assert [score < 0.7 for score in scores.to_pylist()] == [True] * len(texts)


def test_scores_sentences_independently(spark, model):
    scored = score_sentences(
        documents(spark, [(1, "All is well. You blockhead!\nWell"), (2, None)]), model
    )
    assert to_multiset(scored.withColumn("score", scored.score >= 0.7)) == to_multiset(
        [
            (1, 0, "All is well.", False),
            (1, 1, "You blockhead!", True),
            (1, 2, "Well", False),
            (2, 0, "", False),
        ]
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "fine"),
        (4, "blockhead"),
        (4, "blockhead"),
        (5, "ab" * 100_000),
    ]
    docs = documents(spark, [*rows, (6, "well " * 500_000 + " ".join(INSULTS))])
    result = score_toxicity(docs, model).collect()
    assert (
        to_multiset([row.doc_id] for row in result if row.predicted)
        == to_multiset([[4], [4], [6]])
        and len(result) == 8
    )
    assert [row.score for row in result if row.doc_id in (1, 2, 3)] == [0, 0, 0]
    non_toxic_docs = drop_toxic(docs, model)
    assert non_toxic_docs.dtypes == docs.dtypes and to_multiset(
        non_toxic_docs.select("doc_id")
    ) == to_multiset([[1], [2], [3], [None], [5]])


def test_handles_insufficient_training_data_and_empty_input(spark, model):
    docs = documents(spark, [(1, "blockhead"), (2, None)])
    for labels in [], [(1, 1)]:
        untrained_model = train_toxicity_model(
            docs, documents(spark, labels, LABELS_SCHEMA)
        )
        assert to_multiset(score_toxicity(docs, untrained_model)) == to_multiset(
            [(1, 0.0, 0), (2, 0.0, 0)]
        )
    assert not to_multiset(score_toxicity(documents(spark, []), model))
