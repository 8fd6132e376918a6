import random
from collections import Counter

import pytest

from ballotmill.llm import jobs
from ballotmill.llm.mixing import mix_documents, plan_mix
from tests.llm.corpus import to_multiset, documents, get_executed_plan, read_stored_rows

SCHEMA = "doc_id bigint, text string, source string"


def compute_capped_targets(sizes, weights, budget):
    capped = {}
    while True:
        remaining_budget, uncapped = budget - sum(capped.values()), [
            source for source in sizes if source not in capped
        ]
        targets = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped
                if targets[source] > 3 * sizes[source]
            }
        ):
            return targets | capped
        capped |= newly_capped


def assert_mix_matches_targets(result, rows):
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    source_names = sorted(sizes, key=lambda name: (name is None, name))
    targets = compute_capped_targets(
        sizes,
        {name: (5, 2, 1)[i % 3] for i, name in enumerate(source_names)},
        sizes.total(),
    )
    expected = to_multiset(
        (doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows
    )
    assert to_multiset((row.doc_id, row.size) for row in result) == expected
    for row in result:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        sampled_sizes[row.source] += row.taken
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.015, abs=1)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    return [
        (n, "w " * rng.randint(1, 90), rng.choice(["a", "b", "hot", "hot", "hot", "z"]))
        for n in range(400)
    ]


def test_job_meets_targets_without_python_udfs(spark, sample):
    result = jobs.source_mix(spark, sample)
    assert_mix_matches_targets(
        result.collect(),
        read_stored_rows(sample, "documents", "doc_id", "text", "source"),
    )
    assert "Python" not in get_executed_plan(
        result
    ) and "Arrow" not in get_executed_plan(result)


def test_quotas_match_sainte_lague_allocation_and_spans_fill_them(spark, rows):
    weights = {"a": 7, "b": 7, "hot": 11.3, "z": 2.9}
    mix = plan_mix(
        documents(spark, rows, SCHEMA), weights, block_words=10, shard_words=370
    )
    targets = dict(mix.documents.select("source", "target").distinct().collect())
    allocated_blocks = Counter()
    expected = Counter()
    for block in range(round(sum(targets.values()) / 10)):
        selected_source = max(
            sorted(targets),
            key=lambda source: targets[source] / (2 * allocated_blocks[source] + 1),
        )
        allocated_blocks[selected_source] += 1
        expected[block // 37, selected_source] += 1
    assert {
        (row.shard, row.source): row.n_blocks for row in mix.quotas.collect()
    } == expected

    assigned_words = Counter()
    usage_counts = Counter()
    for span in mix.spans.collect():
        assigned_words[span.shard, span.source] += span.n_words
        usage_counts.update(
            (span.doc_id, position)
            for position in range(span.first_word, span.first_word + span.n_words)
        )
    assert assigned_words == {
        quota_key: 10 * n_blocks for quota_key, n_blocks in expected.items()
    }
    for source in weights:
        counts = [
            usage_counts.pop((n, position), 0)
            for n, text, doc_source in rows
            if doc_source == source
            for position in range(len(text) // 2)
        ]
        assert max(counts) - min(counts) <= 1
    assert not usage_counts


def test_sampling_depends_on_seed_not_row_order_or_partitioning(
    spark, rows, configured
):
    baseline = to_multiset(
        plan_mix(documents(spark, rows, SCHEMA), (1, 2), budget=0.5).documents
    )
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            to_multiset(
                plan_mix(
                    documents(spark, rows[::-1], SCHEMA), (1, 2), budget=0.5
                ).documents
            )
            == baseline
        )
    assert (
        to_multiset(
            plan_mix(
                documents(spark, rows, SCHEMA), (1, 2), budget=0.5, seed=1
            ).documents
        )
        != baseline
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *[(1, "the same row", "A")] * 2,
        (None, "no id", "A"),
        (2, None, "b"),
        (3, "", "b"),
        (4, "long " * 200_000, "é"),
        (5, "no source at all", None),
    ]
    docs = documents(spark, rows, SCHEMA)
    mix = plan_mix(docs, jobs.SOURCE_WEIGHTS)
    assert_mix_matches_targets(mix.documents.select("key.doc_id", "*").collect(), rows)
    mixed_docs = mix_documents(docs, mix)
    assert mixed_docs.dtypes == docs.dtypes
    assert to_multiset(mixed_docs.select("doc_id")) == {
        (1,): 6,
        (None,): 3,
        (4,): 1,
        (5,): 3,
    }


@pytest.mark.parametrize("rows", [[], [(1, "", "a")]], ids=["no rows", "no words"])
def test_handles_empty_input(spark, rows):
    mix = plan_mix(documents(spark, rows, SCHEMA), {"a": 1, None: 2})
    assert to_multiset(mix.documents.select("size", "target", "taken")) == to_multiset(
        [(0, 0.0, 0)] * len(rows)
    )
