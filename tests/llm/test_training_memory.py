"""Test that training uses little memory beyond its sample and releases it. The texts and insult are synthetic."""

import random
import resource
import tracemalloc
from pathlib import Path

import numpy as np

from ballotmill.functions.memory import release_freed_memory
from ballotmill.llm.toxicity import _infer_word_labels, train_toxicity_model
from ballotmill.sources.tables import create_small_table
from tests.llm.corpus import generate_words


def get_rss_bytes() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * resource.getpagesize()


def test_counts_words_without_copying_texts():
    vocabulary = [b"blockhead", *(b"word%d" % n for n in range(999))]
    is_toxic = np.arange(2000) % 4 == 0
    bags_of_words = [
        np.arange(0 if toxic else 1, len(vocabulary), dtype=np.int32)
        for toxic in is_toxic
    ]
    # Warm up first so that lazy imports are excluded from the memory measurement.
    _infer_word_labels(vocabulary, bags_of_words[:2], is_toxic[:2])
    tracemalloc.start()
    try:
        toxic_counts, clean_counts = _infer_word_labels(
            vocabulary, bags_of_words, is_toxic
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert toxic_counts == {b"blockhead": 500} and clean_counts == dict.fromkeys(
        vocabulary[1:], 1500
    )
    assert peak_bytes < sum(bag.nbytes for bag in bags_of_words) / 4


def test_training_releases_memory(spark):
    rng = random.Random(18)
    words = generate_words(rng, 2000)
    labels = [(n, int(n % 4 == 0)) for n in range(1000)]
    rows = [
        (n, " ".join(rng.choices(words, k=1000)) + " blockhead" * toxic)
        for n, toxic in labels
    ]
    docs = create_small_table(spark, rows, "doc_id bigint, text string")
    release_freed_memory()
    model = train_toxicity_model(
        docs,
        create_small_table(spark, labels, "doc_id bigint, toxic int"),
        n_landmarks=50,
    )
    rss_after_training = get_rss_bytes()
    release_freed_memory()
    assert b" blockhead " in model.machine.landmarks
    assert rss_after_training - get_rss_bytes() < 10_000_000
