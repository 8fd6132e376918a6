"""Tests that compare estimates and models with exact NumPy results or with baselines."""

import math
import shutil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ballotmill.jobs import JOBS
from ballotmill.operators.places import MUNICIPALITY_TURNOUT_SQL
from ballotmill.operators.votes import VALID_VOTE_ROWS_SQL
from ballotmill.plans.analytics import estimates
from ballotmill.plans.models import (
    anomalies,
    prediction,
    projection,
    similarity,
    structure,
    transitions,
)
from tests import made_up
from tests.comparing import assert_same_rows, run_sql

PRECINCT_KEYS = ["obec_id", "okrsek"]


def load_counted_rows(folder) -> pd.DataFrame:
    return run_sql(folder, VALID_VOTE_ROWS_SQL).to_pandas()


def pivot_votes(folder, year, keys="obec_id") -> pd.DataFrame:
    rows = load_counted_rows(folder)
    return rows[rows.year == year].pivot_table(
        "hlasy", keys, "strana_id", "sum", fill_value=0
    )


def compute_vote_shares(folder, year) -> pd.DataFrame:
    votes = pivot_votes(folder, year)
    votes = votes.loc[votes.sum(axis=1) > 0, votes.sum() > 0]
    return votes.div(votes.sum(axis=1), axis=0)


def to_pandas_by_obec_id(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("obec_id").sort_index()


def pairwise_distances(points, other_points) -> np.ndarray:
    return np.array(
        [
            np.linalg.norm(np.asarray(other_points) - point, axis=1)
            for point in np.asarray(points)
        ]
    )


def copy_source_with_column(
    folder, target_folder, table_name, column, transform
) -> str:
    """Copy a source folder, replacing one column of one table with ``transform(table)``, and return the new path."""
    for name in made_up.TABLES:
        shutil.copyfile(f"{folder}/{name}.parquet", target_folder / f"{name}.parquet")
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    pq.write_table(
        table.set_column(table.column_names.index(column), column, transform(table)),
        target_folder / f"{table_name}.parquet",
    )
    return str(target_folder)


@pytest.fixture(scope="module")
def strays(sample, tmp_path_factory) -> str:
    """Copy the sample and add synthetic noise: 1,200 single-vote rows, each with a party ID unique within its year."""
    folder = tmp_path_factory.mktemp("strays")
    for name in made_up.TABLES:
        table = pq.read_table(f"{sample}/{name}.parquet")
        if name.startswith("party_results"):
            noise = table.take(
                np.random.default_rng(5).choice(len(table), 400)
            ).to_pydict()
            noise |= {"strana_id": range(10**6, 10**6 + 400), "hlasy": ["1"] * 400}
            table = pa.concat_tables([table, pa.table(noise, table.schema)])
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def long_ballot(tmp_path_factory) -> str:
    """Write synthetic results for 64 large parties and two small ones; small party 100 wins every 20th municipality.

    In the latest election, the first precinct has the votes of the two small parties swapped.
    """
    rng, tables = np.random.default_rng(6), {}
    for year in (2017, 2021):
        rows = tables[f"party_results_{year}"] = []
        for obec_id, okrsek in np.ndindex(300, 3):
            votes = dict(enumerate(rng.integers(45, 56, 64)))
            if obec_id % 20 == 0:
                votes |= (
                    {100: 30, 101: 400}
                    if (year, obec_id, okrsek) == (2021, 0, 0)
                    else {100: 400, 101: 30}
                )
            rows += [(obec_id, okrsek, party, str(n)) for party, n in votes.items()]
    return made_up.write_source(tmp_path_factory.mktemp("long_ballot"), **tables)


@pytest.fixture
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def parametrize_tables(*fixture_names):
    return pytest.mark.parametrize("tables", fixture_names, indirect=True)


def test_share_correlation_includes_rare_party_ids(spark, strays):
    shares = pd.concat(
        {year: compute_vote_shares(strays, year) for year in (2013, 2017, 2021)}, axis=1
    )
    actual = structure.party_share_correlation(spark, strays).toArrow().to_pandas()
    actual = actual.sort_values(["year_a", "strana_id_a", "year_b", "strana_id_b"])
    assert shares.shape[1] > 1200
    expected = shares.corr().to_numpy()[np.triu_indices(shares.shape[1], 1)]
    np.testing.assert_allclose(actual.correlation, expected, atol=1e-9)


def test_predictions_preserve_rows_with_rare_party_ids(spark, strays):
    winners = to_pandas_by_obec_id(prediction.winner_prediction(spark, strays))
    assert winners.winner_id.equals(
        compute_vote_shares(strays, 2021).idxmax(axis=1)[winners.index]
    )
    baseline_accuracy = winners.winner_id.value_counts(normalize=True).max()
    assert (winners.predicted_id != winners.winner_id).mean() <= 0.85 * (
        1 - baseline_accuracy
    )

    projected = projection.count_night_projection(spark, strays).toPandas()
    rows = load_counted_rows(strays).dropna(subset="okrsek")
    early_rows = rows[
        (rows.year == 2021)
        & (rows.hlasy > 0)
        & (rows.reported_at <= projection.EARLY_REPORT_CUTOFF)
    ]
    assert sorted(projected.strana_id) == sorted(set(early_rows.strana_id))
    assert (
        projected.projected_share.min() >= 0
        and projected.projected_share.sum() == pytest.approx(1)
    )


def test_small_party_is_predicted_to_win_its_strongholds(spark, long_ballot):
    winners = to_pandas_by_obec_id(prediction.winner_prediction(spark, long_ballot))
    assert winners.index[winners.predicted_id == 100].tolist() == list(
        range(0, 300, 20)
    )


def test_small_party_shares_are_imputed_individually(spark, long_ballot):
    shares = to_pandas_by_obec_id(
        prediction.missing_share_imputation(spark, long_ballot).where(
            "obec_id = 20 AND strana_id >= 100"
        )
    )
    assert len(shares) == 2
    np.testing.assert_allclose(shares.imputed_share, shares.observed_share, atol=0.01)


def test_anomaly_scores_detect_votes_swapped_between_small_parties(spark, long_ballot):
    first, second = (
        anomalies.precinct_anomaly_scores(spark, long_ballot)
        .orderBy("position")
        .take(2)
    )
    assert (
        (first.obec_id, first.okrsek) == (0, 0)
        and first.strana_id in (100, 101)
        and first.score > 3 * second.score
    )


def test_transition_fit_raises_on_non_convergence(spark, sample, monkeypatch):
    monkeypatch.setattr(transitions, "_MAX_ROUNDS", 1)
    monkeypatch.setattr(transitions, "_STEPS_PER_ROUND", 1)
    with pytest.raises(ArithmeticError):
        transitions.voter_transition_matrix(spark, sample)


def test_approx_party_reach_is_within_three_percent(spark, large_sample):
    exact = run_sql(
        large_sample,
        f"""SELECT strana_id, year, count(DISTINCT obec_id),
            count(DISTINCT (obec_id, okrsek)) FILTER (okrsek IS NOT NULL)
        FROM ({VALID_VOTE_ROWS_SQL}) WHERE hlasy > 0 GROUP BY strana_id, ROLLUP (year) ORDER BY 1, 2 NULLS FIRST""",
    ).to_pandas()
    estimated = (
        estimates.approx_party_reach(spark, large_sample)
        .orderBy("strana_id", "year")
        .toArrow()
        .to_pandas()
    )
    np.testing.assert_array_equal(estimated.iloc[:, :2], exact.iloc[:, :2])
    np.testing.assert_allclose(estimated.iloc[:, 2:], exact.iloc[:, 2:], rtol=0.03)


def test_share_quantiles_are_observed_values_within_rank_tolerance(spark, source):
    votes = (
        load_counted_rows(source)
        .groupby(["year", *PRECINCT_KEYS, "strana_id"])
        .hlasy.sum()
    )
    shares = (
        (votes / votes.groupby(["year", *PRECINCT_KEYS]).transform("sum"))
        .dropna()
        .groupby(["year", "strana_id"])
    )
    rows = estimates.approx_precinct_share_quantiles(spark, source).collect()
    assert len(rows) == shares.ngroups
    for year, party, n, *quantiles in rows:
        sorted_shares = np.sort(shares.get_group((year, party)))
        assert n == len(sorted_shares)
        for q, value in zip([0.1, 0.5, 0.9, 0.99], quantiles):
            assert (
                np.abs(np.flatnonzero(sorted_shares == value) + 1 - q * n).min()
                <= 0.005 * n + 1
            )


def test_quick_count_samples_ten_percent_deterministically_by_seed(
    spark, sample, tmp_path, configured
):
    def run_quick_count(name, seed):
        result_df = estimates.sampled_quick_count(
            spark, sample, seed=seed, out=str(tmp_path / name)
        )
        sampled_precincts = pd.read_parquet(tmp_path / name / "sampled_precincts")
        return result_df, sorted(
            sampled_precincts[PRECINCT_KEYS].itertuples(index=False, name=None)
        )

    votes, (result_df, sampled_keys) = pivot_votes(
        sample, 2021, PRECINCT_KEYS
    ), run_quick_count("first", 1)
    assert len(set(sampled_keys)) == math.ceil(len(votes) / 10)
    shares = votes.loc[sampled_keys].sum() / votes.loc[sampled_keys].to_numpy().sum()
    assert_same_rows(
        result_df,
        [(party, len(sampled_keys), share) for party, share in shares.items()],
    )
    with configured(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    ):
        assert (
            run_quick_count("again", 1)[1]
            == sampled_keys
            != run_quick_count("other", 2)[1]
        )


@parametrize_tables("large_sample", "strays")
def test_similarity_search_maintains_recall_when_partitioned_into_cells(spark, tables):
    shares = compute_vote_shares(tables, 2021)
    exact_distances = pairwise_distances(shares, shares)
    fifth_nearest_distance = np.sort(exact_distances, axis=1)[:, 5]
    for neighbours_df in (
        similarity.approx_similar_municipalities(spark, tables),
        similarity.approx_similar_municipalities(spark, tables, cell_capacity=128),
    ):
        queries, _, neighbours, distances = (
            column.to_numpy() for column in neighbours_df.toArrow().columns
        )
        queries = shares.index.get_indexer(queries)
        neighbours = shares.index.get_indexer(neighbours)
        assert (
            len(set(zip(queries, neighbours))) == 5 * len(shares)
            and (queries != neighbours).all()
        )
        np.testing.assert_allclose(
            distances, exact_distances[queries, neighbours], rtol=1e-9
        )
        assert (distances <= fifth_nearest_distance[queries] + 1e-12).mean() >= 0.97


@parametrize_tables("large_sample", "strays")
def test_clusters_converge_to_near_optimal_inertia(spark, tables, tmp_path):
    shares = compute_vote_shares(tables, 2021)
    assignments = to_pandas_by_obec_id(
        structure.municipality_clusters(spark, tables, out=str(tmp_path))
    )
    cluster_means = shares.groupby(assignments.cluster).mean()
    distances = pairwise_distances(cluster_means, shares).T
    assert assignments.index.equals(
        shares.index
    ) and assignments.cluster.unique().tolist() == [0, 1, 2, 3, 4]
    np.testing.assert_allclose(
        assignments.distance,
        distances[np.arange(len(shares)), assignments.cluster],
        rtol=1e-9,
    )
    assert (distances.argmin(axis=1) == assignments.cluster).mean() >= 0.99

    def compute_kmeans_inertia(seed):
        centroids = shares.sample(5, random_state=seed)
        for _ in range(60):
            centroids = shares.groupby(
                pairwise_distances(centroids, shares).argmin(axis=0)
            ).mean()
        return np.square(pairwise_distances(centroids, shares).min(axis=0)).sum()

    assert np.square(assignments.distance).sum() <= 1.03 * min(
        map(compute_kmeans_inertia, range(10))
    )
    profiles = pd.read_parquet(tmp_path / "cluster_profiles")
    np.testing.assert_allclose(
        profiles.pivot(index="cluster", columns="strana_id", values="mean_share"),
        cluster_means,
    )
    assert (
        profiles.groupby("cluster").n_municipalities.first().tolist()
        == np.bincount(assignments.cluster).tolist()
    )


def test_clustering_separates_rare_profiles_from_many_duplicates(spark, tmp_path):
    results = [(obec_id, 1, min(obec_id, 5), "10") for obec_id in range(1, 5000)]
    assignments = to_pandas_by_obec_id(
        structure.municipality_clusters(
            spark, made_up.write_source(tmp_path, party_results_2021=results)
        )
    )
    assert (
        assignments.cluster.tolist() == [0, 1, 2, 3] + [4] * 4995
        and (assignments.distance == 0).all()
    )


@parametrize_tables("sample", "awkward", "strays")
def test_principal_components_match_numpy_svd(spark, tables, tmp_path):
    centred = (
        compute_vote_shares(tables, 2021) - compute_vote_shares(tables, 2021).mean()
    )
    _, singular_values, axes = np.linalg.svd(centred, full_matrices=False)
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:3]])
    scores = to_pandas_by_obec_id(
        structure.vote_profile_components(spark, tables, out=str(tmp_path))
    )
    np.testing.assert_allclose(scores, centred @ axes.T, atol=1e-9)
    weights = pd.read_parquet(tmp_path / "component_weights")
    np.testing.assert_allclose(
        weights.pivot(index="axis", columns="strana_id", values="weight"),
        axes,
        atol=1e-9,
    )
    np.testing.assert_allclose(
        weights.groupby("axis").variance_share.first(),
        singular_values[:3] ** 2 / (singular_values**2).sum(),
    )


def test_constant_shares_add_no_component_and_have_null_correlation(spark, tmp_path):
    results = [
        (n, 1, party, str(votes))
        for n in (1, 2, 3)
        for party, votes in [(1, n), (2, 4 - n), (3, 3)]
    ]
    source = made_up.write_source(tmp_path, party_results_2021=results)
    step = math.sqrt(2) / 7
    assert_same_rows(
        structure.vote_profile_components(spark, source),
        [(n, (n - 2) * step, 0.0, 0.0) for n in (1, 2, 3)],
    )
    assert_same_rows(
        structure.party_share_correlation(spark, source).select(
            "strana_id_a", "strana_id_b", "correlation"
        ),
        [(1, 2, -1.0), (1, 3, None), (2, 3, None)],
    )


@parametrize_tables("sample", "awkward", "strays")
def test_transition_optimality_gap_is_within_tolerance(spark, tables):
    shares_2017, shares_2021 = compute_vote_shares(tables, 2017).align(
        compute_vote_shares(tables, 2021), "inner", axis=0
    )
    shares_2017, shares_2021 = (
        shares.loc[:, shares.any()] for shares in (shares_2017, shares_2021)
    )
    rows = (
        transitions.voter_transition_matrix(spark, tables, tolerance=1e-3)
        .toArrow()
        .to_pandas()
    )
    fractions = rows.pivot(
        index="from_strana_id", columns="to_strana_id", values="fraction"
    )
    assert (fractions >= 0).all(axis=None)
    np.testing.assert_allclose(fractions.sum(axis=1), 1)
    residuals = shares_2017 @ fractions - shares_2021
    gradient = 2 * shares_2017.T @ residuals
    duality_gap = (gradient * fractions).to_numpy().sum() - gradient.min(axis=1).sum()
    assert duality_gap <= 1e-3 * np.square(residuals.to_numpy()).sum()


def test_transitions_recover_known_fractions(spark, tmp_path):
    fractions = np.array([[0.7, 0.3], [0.0, 1.0], [0.5, 0.5]])
    votes_2017 = np.random.default_rng(4).integers(1, 30, (20, 3)) * 10
    tables = {
        f"party_results_{year}": [
            (obec_id, 1, party, f"{n:.0f}")
            for (obec_id, party), n in np.ndenumerate(votes)
        ]
        for year, votes in [(2017, votes_2017), (2021, votes_2017 @ fractions)]
    }
    rows = sorted(
        transitions.voter_transition_matrix(
            spark, made_up.write_source(tmp_path, **tables)
        ).collect()
    )
    np.testing.assert_allclose(
        [row.fraction for row in rows], fractions.ravel(), atol=1e-5
    )


def test_turnout_prediction_beats_both_baselines(spark, sample, tmp_path):
    result = to_pandas_by_obec_id(
        prediction.turnout_prediction(spark, sample, out=str(tmp_path))
    )
    turnout = (
        run_sql(sample, MUNICIPALITY_TURNOUT_SQL)
        .to_pandas()
        .pivot(index="obec_id", columns="year", values="turnout")
    )
    np.testing.assert_allclose(
        result[["turnout_2017", "turnout_2021"]], turnout[[2017, 2021]].dropna()
    )
    predictions = result.predicted, result.turnout_2017, result.turnout_2021.mean()
    model_mae, *baseline_maes = maes = [
        (result.turnout_2021 - predicted).abs().mean() for predicted in predictions
    ]
    assert result.predicted.between(0, 1).all() and model_mae <= 0.8 * min(
        baseline_maes
    )
    np.testing.assert_allclose(
        pd.read_parquet(tmp_path / "turnout_prediction_error").iloc[0],
        [len(result), *maes],
    )


def test_winner_prediction_beats_majority_baseline_and_is_calibrated(
    spark, large_sample, tmp_path
):
    result = to_pandas_by_obec_id(
        prediction.winner_prediction(spark, large_sample, out=str(tmp_path))
    )
    winners = (
        compute_vote_shares(large_sample, 2021)
        .idxmax(axis=1)
        .filter(compute_vote_shares(large_sample, 2017).index)
    )
    assert result.winner_id.to_dict() == winners.to_dict()
    is_correct = result.predicted_id == result.winner_id
    baseline_accuracy = winners.value_counts(normalize=True).max()
    assert 1 - is_correct.mean() <= 0.7 * (1 - baseline_accuracy)
    assert (
        result.confidence.between(0, 1).all()
        and abs(result.confidence.mean() - is_correct.mean()) < 0.1
    )
    metrics = pd.read_parquet(tmp_path / "winner_prediction_accuracy").iloc[0]
    np.testing.assert_allclose(
        metrics, [len(result), is_correct.mean(), baseline_accuracy]
    )


@parametrize_tables("sample", "strays")
def test_imputed_shares_beat_mean_baseline(spark, tables, tmp_path):
    result = to_pandas_by_obec_id(
        prediction.missing_share_imputation(spark, tables, out=str(tmp_path))
    ).pivot(columns="strana_id")
    observed = result.observed_share
    imputed = result.imputed_share
    np.testing.assert_allclose(
        observed,
        compute_vote_shares(tables, 2021).reindex(
            compute_vote_shares(tables, 2017).index
        ),
    )
    np.testing.assert_allclose(imputed.sum(axis=1), 1)
    model_mse, baseline_mse = (
        np.nanmean(np.square(observed - predicted))
        for predicted in (imputed, observed.mean())
    )
    assert (
        observed.isna().any(axis=None)
        and (imputed >= 0).all(axis=None)
        and model_mse <= 0.7 * baseline_mse
    )
    metrics = pd.read_parquet(tmp_path / "imputation_error").iloc[0]
    np.testing.assert_allclose(
        metrics, [len(observed.dropna()), model_mse, baseline_mse]
    )


@pytest.mark.parametrize(
    "job, table, column, value, outcome, predicted",
    [
        (
            "turnout_prediction",
            "election_summary_2021",
            "vydane_obalky",
            1,
            "turnout_2021",
            "predicted",
        ),
        (
            "winner_prediction",
            "party_results_2021",
            "hlasy",
            "7",
            "winner_id",
            "confidence",
        ),
        (
            "missing_share_imputation",
            "party_results_2021",
            "hlasy",
            "7",
            "observed_share",
            "imputed_share",
        ),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, sample, tmp_path, job, table, column, value, outcome, predicted
):
    before = to_pandas_by_obec_id(JOBS[job](spark, sample))
    modified_ids = [before.index[0]]
    modified_source = copy_source_with_column(
        sample,
        tmp_path,
        table,
        column,
        lambda rows: pc.if_else(
            pc.is_in(rows["obec_id"], pa.array(modified_ids)), value, rows[column]
        ),
    )
    after = to_pandas_by_obec_id(JOBS[job](spark, modified_source))
    assert not after.loc[modified_ids, outcome].equals(
        before.loc[modified_ids, outcome]
    )
    np.testing.assert_allclose(
        np.sort(after.loc[modified_ids, predicted]),
        np.sort(before.loc[modified_ids, predicted]),
        atol=1e-9,
    )


def test_projection_corrects_early_shares_without_lookahead(
    spark, large_sample, tmp_path
):
    def run_projection(folder):
        return (
            projection.count_night_projection(spark, folder)
            .orderBy("strana_id")
            .toArrow()
            .to_pandas()
        )

    shares = run_projection(large_sample)
    rows = load_counted_rows(large_sample).query("year == 2021").dropna(subset="okrsek")
    for column, subset in [
        ("final_share", rows),
        ("early_share", rows[rows.reported_at <= projection.EARLY_REPORT_CUTOFF]),
    ]:
        np.testing.assert_allclose(
            shares[column],
            (subset.groupby("strana_id").hlasy.sum() / subset.hlasy.sum())[
                shares.strana_id
            ],
        )
    projected_error, early_error = (
        (shares[name] - shares.final_share).abs().sum()
        for name in ("projected_share", "early_share")
    )
    assert (
        projected_error <= 0.25 * early_error
        and shares.projected_share.sum() == pytest.approx(1)
    )

    def overwrite_late_votes(table):
        return pc.if_else(
            pc.less_equal(
                table["reported_at"], projection.EARLY_REPORT_CUTOFF
            ).fill_null(False),
            table["hlasy"],
            "3",
        )

    modified_shares = run_projection(
        copy_source_with_column(
            large_sample, tmp_path, "party_results_2021", "hlasy", overwrite_late_votes
        )
    )
    np.testing.assert_allclose(
        modified_shares.projected_share, shares.projected_share, atol=1e-9
    )


@parametrize_tables("sample", "strays")
def test_anomaly_scores_detect_precincts_with_misattributed_votes(
    spark, tables, tmp_path
):
    votes = pivot_votes(tables, 2021, PRECINCT_KEYS)
    corrupted_keys = votes[votes.sum(axis=1) > 150].sample(5, random_state=0).index
    shifted_party_ids = dict(zip(votes.columns, np.roll(votes.columns, 1)))

    # Simulate a data entry error: in five precincts, each vote count is assigned to the previous party.
    def shift_party_ids(table):
        rows = table.to_pandas()
        is_corrupted = pd.MultiIndex.from_frame(rows[PRECINCT_KEYS]).isin(
            corrupted_keys
        )
        return pa.array(
            rows.strana_id.mask(is_corrupted, rows.strana_id.map(shifted_party_ids)),
            pa.int64(),
        )

    source = copy_source_with_column(
        tables, tmp_path, "party_results_2021", "strana_id", shift_party_ids
    )
    ranking = (
        anomalies.precinct_anomaly_scores(spark, source)
        .orderBy("position")
        .toArrow()
        .to_pandas()
    )
    assert ranking.position.tolist() == list(
        range(1, (votes.sum(axis=1) > 0).sum() + 1)
    )
    assert ranking.score.is_monotonic_decreasing and 0.8 < ranking.score.median() < 1.2
    assert set(corrupted_keys) <= set(ranking.head(10).set_index(PRECINCT_KEYS).index)


@pytest.mark.parametrize(
    "job", [name for name, job in JOBS.items() if ".models." in job.__module__]
)
@pytest.mark.parametrize("years", [(2013, 2017, 2021), (2017,), (2021,)], ids=str)
def test_models_handle_single_municipality_and_missing_elections(
    spark, tmp_path, job, years
):
    tables = {
        f"party_results_{year}": [(10, 1, 1, "5", None, made_up.minutes_after_close(0))]
        for year in years
    }
    tables |= {
        f"election_summary_{year}": [
            dict(obec_id=10, okres_id=1, volici=9, vydane_obalky=5)
        ]
        for year in years
    }
    for row in JOBS[job](spark, made_up.write_source(tmp_path, **tables)).collect():
        values = [
            value for name, value in row.asDict().items() if name != "correlation"
        ]
        assert all(value is not None and math.isfinite(value) for value in values)
