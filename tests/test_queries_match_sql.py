"""Compare each query that has an exact SQL equivalent against its DuckDB reference."""

import pytest

from shelfspark.queries import (
    analysis,
    analysis_sql,
    enrichment,
    enrichment_sql,
    lists,
    lists_sql,
    modeling,
    modeling_sql,
    negatives,
    negatives_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, assert_scalable_plan, query_duckdb

SQL_BY_QUERY = {
    lists.flatten_list_payloads: lists_sql.FLAT_ENTRIES,
    lists.audit_list_payloads: lists_sql.PAYLOAD_AUDIT,
    lists.audit_payload_layout: lists_sql.PAYLOAD_LAYOUT,
    lists.walk_week_chain: lists_sql.WEEK_CHAIN,
    lists.collect_weekly_lists: lists_sql.ENTRIES_OF_NEWEST_WEEKS,
    lists.build_blocklist: lists_sql.BLOCKLIST_OF_PAYLOADS,
    lists.merge_lists_into_archive: lists_sql.MERGE_ACTIONS,
    lists.build_unique_books: lists_sql.UNIQUE_BOOKS,
    lists.list_run_history: lists_sql.LIST_RUNS,
    lists.list_distinct_counts: lists_sql.DISTINCT_COUNTS,
    lists.most_frequent_books: lists_sql.MOST_FREQUENT_BOOKS,
    lists.longest_running_books: lists_sql.LONGEST_RUNNING_BOOKS,
    lists.clean_isbns: lists_sql.CLEANED_ISBNS,
    enrichment.extract_volumes: enrichment_sql.FLAT_VOLUMES,
    enrichment.match_volumes: enrichment_sql.VOLUME_MATCHES,
    enrichment.triage_volume_cache: enrichment_sql.CACHE_TRIAGE,
    enrichment.reconcile_enrichment: enrichment_sql.ENRICHMENT_RECONCILIATION,
    enrichment.enrich_from_volumes: enrichment_sql.ENRICHED_BOOKS,
    enrichment.enrichment_rejects: enrichment_sql.ENRICHMENT_REJECTS,
    enrichment.detect_series: enrichment_sql.SERIES_OF_WORKS,
    enrichment.resolve_library_links: enrichment_sql.LIBRARY_LINKS,
    enrichment.extract_library_records: enrichment_sql.RECORDS_OF_EDITIONS,
    enrichment.enrich_from_library: enrichment_sql.NEW_LIBRARY_RECORDS,
    negatives.blocklist_key_sets: negatives_sql.BLOCKED_KEYS,
    negatives.extract_candidates: negatives_sql.CANDIDATES,
    negatives.screen_candidates: negatives_sql.VERDICTS,
    negatives.rescreen_negatives: negatives_sql.BARRED_NEGATIVES,
    analysis.clean_combined_sources: analysis_sql.CLEANED_BOOKS,
    analysis.quality_audit: analysis_sql.QUALITY_AUDIT,
    analysis.completeness_distribution: analysis_sql.COMPLETENESS_COUNTS,
    analysis.decode_list_text: analysis_sql.DECODED_SUBJECTS,
    analysis.volume_features: analysis_sql.VOLUME_FEATURES,
    analysis.longevity_targets: analysis_sql.LONGEVITY_TARGETS,
    analysis.library_features: analysis_sql.LIBRARY_FEATURES,
    analysis.build_merged_features: analysis_sql.MERGED_FEATURES,
    analysis.build_labeled_books: analysis_sql.LABELED_BOOKS,
    analysis.write_profile_report: analysis_sql.KEY_FIGURES,
    analysis.dataset_overview: analysis_sql.DATASET_OVERVIEW,
    analysis.missingness_report: analysis_sql.MISSINGNESS,
    analysis.numeric_summary: analysis_sql.NUMERIC_SUMMARY,
    analysis.categorical_summary: analysis_sql.CATEGORICAL_SUMMARY,
    analysis.target_correlations: analysis_sql.TARGET_CORRELATIONS,
    analysis.correlation_matrix: analysis_sql.CORRELATION_MATRIX,
    analysis.weeks_histogram: analysis_sql.WEEKS_HISTOGRAM,
    analysis.month_genre_crosstab: analysis_sql.MONTH_GENRE_COUNTS,
    analysis.long_run_rate_by_genre: analysis_sql.LONG_RUN_RATES,
    analysis.top_lists_and_genres: analysis_sql.TOP_LISTS_AND_GENRES,
    analysis.paired_observations: analysis_sql.SCATTER_POINTS,
    analysis.box_statistics: analysis_sql.BOX_STATISTICS,
    analysis.class_balance: analysis_sql.CLASS_BALANCE,
    analysis.coverage_by_class: analysis_sql.COVERAGE_BY_CLASS,
    analysis.coverage_pivot: analysis_sql.COVERAGE_PIVOT,
    analysis.distribution_by_class: analysis_sql.DISTRIBUTION_BY_CLASS,
    analysis.leakage_tag_audit: analysis_sql.LEAKING_TAGS,
    modeling.author_history_features: modeling_sql.AUTHOR_HISTORIES,
    enrichment.observe_enrichment: enrichment_sql.ENRICHMENT_RECONCILIATION,
    analysis.merge_bucketed_records: analysis_sql.MERGED_FEATURES,
    modeling.model_features: modeling_sql.MODEL_FEATURES,
    modeling.cap_rare_categories: modeling_sql.CAPPED_CATEGORIES,
    modeling.subject_vocabulary: modeling_sql.SUBJECT_VOCABULARY,
    modeling.fit_numeric_scaling: modeling_sql.NUMERIC_SCALING,
    modeling.training_design_matrix: modeling_sql.TRAINING_DESIGN_MATRIX,
    modeling.reuse_preprocessing_stages: modeling_sql.ENCODED_VOLUMES,
    modeling.description_term_features: modeling_sql.DESCRIPTION_TERMS,
    modeling.find_label_proxies: modeling_sql.LABEL_PROXIES,
    scoring.validate_submissions: scoring_sql.SUBMISSION_ERRORS,
    scoring.normalize_submissions: scoring_sql.NORMALIZED_SUBMISSIONS,
    scoring.scoring_design_matrix: scoring_sql.SCORING_DESIGN_MATRIX,
    scoring.training_set_from_sources: scoring_sql.TRAINING_SET,
    scoring.scoring_input_drift: scoring_sql.MONTHLY_DRIFT,
    streams.stream_list_ingest: lists_sql.LATEST_ENTRIES,
    streams.stream_unique_books: streams_sql.CURRENT_BOOKS,
    streams.stream_blocklist_upsert: streams_sql.BLOCKLIST_OF_ARCHIVE,
    streams.stream_library_enrichment: enrichment_sql.RECORDS_OF_ENRICHED_BOOKS,
    streams.stream_candidate_screening: streams_sql.CANDIDATE_POOL,
    streams.stream_submission_counts: streams_sql.DAILY_SUBMISSION_COUNTS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, roughened, query):
    result = query(spark, roughened)
    assert_same_rows(result, query_duckdb(roughened, SQL_BY_QUERY[query]))
    assert_scalable_plan(result)
