"""Registry of the jobs exposed by the CLI, keyed by name."""

from ballotmill.plans.analytics import (
    areas,
    estimates,
    movement,
    precincts,
    seats,
    support,
    winners,
)
from ballotmill.plans.models import (
    anomalies,
    prediction,
    projection,
    similarity,
    structure,
    transitions,
)
from ballotmill.plans.quality import figures, keys, page_audits, reconciliation
from ballotmill.plans.reporting import (
    dashboard,
    regional,
    transfer,
    unified_view,
    warehouse,
)
from ballotmill.plans.scraping import (
    chain,
    crawl,
    links,
    loading,
    municipalities,
    names,
    regions,
    result_tables,
    versions,
)
from ballotmill.streaming import fetch_log, pages, results

JOBS = {
    job.__name__: job
    for job in (
        links.yearly_link_export,
        links.link_csv_read,
        links.link_list_upsert,
        regions.region_scrape_run,
        regions.region_scrape_turnout,
        regions.region_scrape_party_results,
        regions.region_results_all_tables,
        regions.region_page_rejects,
        regions.region_count_history,
        municipalities.municipality_scrape_run,
        municipalities.municipality_scrape_turnout,
        municipalities.municipality_scrape_party_results,
        municipalities.municipality_page_rejects,
        municipalities.municipality_party_sets,
        municipalities.page_table_rows,
        names.scraped_party_names,
        names.party_name_matching,
        loading.load_scraped_results,
        loading.load_scraped_summaries,
        chain.pages_to_region_export,
        result_tables.pages_to_result_tables,
        crawl.link_page_lookup,
        crawl.refetch_queue,
        crawl.crawl_coverage,
        versions.page_store_compaction,
        versions.page_revision_changes,
        unified_view.votes_summary,
        unified_view.region_export,
        unified_view.all_regions_export,
        regional.regional_report_run,
        regional.regional_report,
        regional.regional_top_parties,
        regional.regional_party_series,
        regional.regional_party_trend,
        regional.regional_municipality_preview,
        regional.enriched_results,
        regional.votes_by_party_name,
        dashboard.dashboard_star_export,
        dashboard.dense_vote_matrix,
        dashboard.votes_wide_by_year,
        warehouse.yearly_results_union,
        warehouse.precinct_results_upsert,
        warehouse.municipality_history,
        transfer.database_table_transfer,
        keys.dimension_key_audit,
        keys.join_loss_audit,
        figures.vote_text_conversion,
        figures.turnout_validation,
        figures.turnout_outliers,
        page_audits.page_totals_audit,
        page_audits.page_heading_audit,
        reconciliation.valid_votes_reconciliation,
        reconciliation.page_database_reconciliation,
        reconciliation.region_totals_reconciliation,
        reconciliation.report_route_differences,
        areas.top_parties_per_region,
        areas.party_trend_by_year,
        areas.vote_rollup,
        areas.turnout_rollup,
        winners.municipality_winners,
        winners.winner_transitions,
        movement.party_swing,
        movement.volatility_and_fragmentation,
        support.party_strongholds,
        support.party_concentration,
        support.support_by_municipality_size,
        seats.seat_allocation,
        precincts.precinct_deviation,
        precincts.count_progress,
        estimates.approx_party_reach,
        estimates.approx_precinct_share_quantiles,
        estimates.sampled_quick_count,
        similarity.district_peer_municipalities,
        similarity.approx_similar_municipalities,
        similarity.district_voting_blocs,
        structure.municipality_clusters,
        structure.vote_profile_components,
        structure.party_share_correlation,
        transitions.voter_transition_matrix,
        prediction.turnout_prediction,
        prediction.winner_prediction,
        prediction.missing_share_imputation,
        projection.count_night_projection,
        anomalies.precinct_anomaly_scores,
        pages.stream_turnout_extraction,
        pages.stream_current_party_results,
        fetch_log.stream_fetch_health,
        fetch_log.stream_fetch_recovery,
        results.stream_region_party_totals,
        results.stream_corrected_totals,
        results.stream_municipality_completion,
    )
}
