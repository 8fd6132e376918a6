import random

import numpy as np
import pytest

from ballotmill.llm import jobs
from ballotmill.llm.covariance import fit_robust_models
from ballotmill.llm.quality import score_quality
from ballotmill.sources.tables import create_small_table
from tests.llm.corpus import (
    to_multiset,
    run_sql_as_multiset,
    documents,
    get_executed_plan,
    generate_text,
    read_stored_rows,
)

SCHEMA = "doc_id bigint, text string, lang string, source string"


def test_job_matches_reference_sql_and_quality_labels(spark, sample):
    result = jobs.quality_rules(spark, sample)
    rows_by_id = {row.doc_id: row for row in result.collect()}
    assert to_multiset(row[:7] for row in rows_by_id.values()) == run_sql_as_multiset(
        jobs.TEXT_STATISTICS_SQL, sample
    )
    assert not any(row.kept for row in rows_by_id.values() if row.base_failed)
    assert "Python" not in get_executed_plan(
        result
    ) and "Arrow" not in get_executed_plan(result)

    labels = read_stored_rows(sample, "labels", "doc_id", "quality")
    outcomes = [
        (is_high_quality, rows_by_id[n].kept)
        for n, is_high_quality in labels
        if not rows_by_id[n].base_failed
    ]
    assert (
        np.mean(
            [
                is_retained
                for is_high_quality, is_retained in outcomes
                if is_high_quality
            ]
        )
        > 0.98
    )
    assert (
        np.mean(
            [
                is_retained
                for is_high_quality, is_retained in outcomes
                if not is_high_quality
            ]
        )
        < 0.15
    )


def test_robust_covariance_resists_masking_by_clustered_outliers(spark):
    rng = np.random.default_rng(7)
    covariance = np.array([[2.0, 1.2, 0.0], [1.2, 1.0, 0.3], [0.0, 0.3, 1.5]])
    means = {"a": np.zeros(3), None: np.array([50.0, -20.0, 5.0])}
    rows = []
    for group, mean in means.items():
        outliers = rng.normal(mean + [8, -8, 0], 0.5, (1000, 3))
        rows += [
            (group, x)
            for x in np.vstack(
                [rng.multivariate_normal(mean, covariance, 4000), outliers]
            ).tolist()
        ]
    points = create_small_table(
        spark, rows, "part string, x array<double>"
    ).repartition(4)
    for row in fit_robust_models(points, ["part"], [0.05] * 3, support=0.6).collect():
        estimate = np.linalg.inv(row.model.precision)
        assert row.n_rows == 5000 and row.model.mean == pytest.approx(
            means[row.part], abs=0.15
        )
        assert row.model.log_det == pytest.approx(np.linalg.slogdet(estimate)[1])
        assert estimate / np.trace(estimate) == pytest.approx(
            covariance / np.trace(covariance), abs=0.04
        )
        assert 1 < np.trace(estimate) / np.trace(covariance) < 1.5


def test_handles_edge_case_rows_and_small_groups(spark):
    rng = random.Random(8)
    rows = [(n, generate_text(rng, 80), None, None) for n in range(100, 140)] + [
        (140, generate_text(rng, 60), "de", "a")
    ] * 30
    rows += [
        (1, None, None, None),
        (2, "", "en", "a"),
        (3, "a b c x\n a b c\r\n \n \na b c x\né #|", "en", "a"),
        (4, generate_text(rng, 80).upper(), None, "too small for a model of its own"),
        (5, generate_text(rng, 80).upper(), "too small for any model", "a"),
        (None, generate_text(rng, 300_000), None, None),
        (6, "again " * 300_000, None, None),
    ]
    result = score_quality(documents(spark, rows, SCHEMA)).collect()
    assert len(result) == len(rows)
    assert sorted(row.doc_id for row in result if not row.kept) == [1, 2, 3, 4, 6]
    rows_by_id = {row.doc_id: row for row in result}
    assert (
        rows_by_id[1][3:]
        == rows_by_id[2][3:]
        == (0, 0, 0, 0, 0, 0, 0, True, None, False)
    )
    assert rows_by_id[3][3:10] == (13, 14, 2, 0, 4, 1, 11)
    assert (
        rows_by_id[5].distance is None
        and rows_by_id[140].distance == 0
        and rows_by_id[6].n_repeat_words == 300_000
    )


def test_handles_empty_input(spark):
    assert not to_multiset(score_quality(documents(spark, [], SCHEMA)))
