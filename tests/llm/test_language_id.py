import random
import zlib

import numpy as np
import pytest

from ballotmill.llm import jobs
from ballotmill.llm.language_id import (
    identify_languages,
    detect_language_spans,
    train_language_model,
)
from ballotmill.llm.recurrent import PADDING, ByteNetwork
from ballotmill.llm.sampling import sample_labelled_documents
from tests.llm.corpus import (
    to_multiset,
    documents,
    generate_words,
    get_executed_plan,
    read_stored_rows,
)

SCHEMA = "doc_id bigint, text string, lang string"
ALPHABETS = {"latin": "abcdefgh", "greek": "αβγδεζηθ"}


def generate_language_text(rng, language, n_words):
    return " ".join(generate_words(rng, n_words, ALPHABETS[language]))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    rows = [
        (n, generate_language_text(rng, language, 30), language)
        for n, language in enumerate([*ALPHABETS] * 10)
    ]
    rows += [
        (20, None, "other"),
        (None, "no id", "other"),
        (21, "no label", None),
        rows[0],
    ]
    return train_language_model(documents(spark, rows, SCHEMA), n_steps=40)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(12)
    network = ByteNetwork(
        *(weights.astype(float) for weights in ByteNetwork.untrained(3, 4, rng))
    )
    windows = rng.integers(0, 4, (7, 5)).astype(np.uint8)
    classes = rng.integers(0, 3, 5)
    windows[4:, 0] = PADDING

    def compute_loss():
        return -np.log(network.probabilities(windows)[:, classes, np.arange(5)])[
            windows != PADDING
        ].mean()

    for weights, gradient in zip(network, network.gradients(windows, classes)):
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=0
        )
    assert network.probabilities(windows)[:4, :, :1] == pytest.approx(
        network.probabilities(windows[:4, :1])
    )


def test_job_is_accurate_on_held_out_documents(spark, sample):
    true_labels = dict(read_stored_rows(sample, "documents", "doc_id", "lang"))
    result = jobs.language_id(spark, sample)
    rows = result.collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(str(n).encode()) % 4 == 2 for n in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
    assert all(
        0 <= row.score <= 1 for row in rows
    ) and "Exchange" not in get_executed_plan(result)


def test_language_spans_label_every_byte(spark, model):
    rng = random.Random(13)
    latin = generate_language_text(rng, "latin", 100)
    greek = generate_language_text(rng, "greek", 100)
    spans = detect_language_spans(
        documents(spark, [(1, latin + greek), (2, None), (3, ""), (4, latin)]), model
    )
    labels = {1: [], 4: []}
    for span in spans.orderBy("doc_id", "first_byte").collect():
        assert span.first_byte == len(labels[span.doc_id])
        labels[span.doc_id] += [span.lang] * span.n_bytes
    true_labels = (
        ["latin"] * len(latin)
        + ["greek"] * len(greek.encode())
        + ["latin"] * len(latin)
    )
    assert (
        np.mean(
            [
                predicted == expected
                for predicted, expected in zip(
                    labels[1] + labels[4], true_labels, strict=True
                )
            ]
        )
        > 0.95
    )


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(14)
    mostly_greek = generate_language_text(rng, "latin", 2000) + generate_language_text(
        rng, "greek", 200_000
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (None, "abc"),
        (4, "αβγ"),
        (4, "αβγ"),
        (5, mostly_greek),
    ]
    result = identify_languages(documents(spark, rows), model).collect()
    expected = [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (None, "latin"),
        (4, "greek"),
        (4, "greek"),
        (5, "greek"),
    ]
    assert to_multiset(row[:2] for row in result) == to_multiset(expected)
    assert all(
        row.score == 0 if row.lang_pred == "und" else row.score > 0.5 for row in result
    )


def test_handles_empty_training_set_and_empty_input(spark, model):
    untrained_model = train_language_model(documents(spark, [], SCHEMA))
    assert to_multiset(
        identify_languages(documents(spark, [(1, "abc")]), untrained_model).select(
            "lang_pred"
        )
    ) == to_multiset([["und"]])
    assert not to_multiset(identify_languages(documents(spark, []), model))


def test_sample_is_bounded_balanced_and_deterministic(spark):
    rows = [(n, f"text {n:05}", "rare" if n % 100 == 0 else "hot") for n in range(2000)]
    docs = documents(spark, rows, "doc_id bigint, text string, label string")
    sample = sample_labelled_documents(docs, docs, max_rows=60, max_bytes=500, seed=0)
    assert to_multiset(zip(sample["label"].to_pylist())) == {
        ("hot",): 30,
        ("rare",): 20,
    }
    assert (
        sample_labelled_documents(
            docs.repartition(7), docs, max_rows=50, max_bytes=10_000, seed=0
        )
        == sample
    )
