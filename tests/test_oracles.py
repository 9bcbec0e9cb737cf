"""Each job against its reference SQL, on the small tables and on the odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_result
from rankfold.plans import approx as approx_jobs
from rankfold.plans import changes as change_jobs
from rankfold.plans import ratings as ratings_jobs
from rankfold.plans import scoring as scoring_jobs
from rankfold.plans import streams as stream_jobs
from rankfold.plans import training as training_jobs

CASES = [
    (ratings_jobs.ingest_rating_lines, ratings_jobs.PARSED_RATING_LINES_SQL),
    (ratings_jobs.reject_report, ratings_jobs.REJECTED_LINES_BY_REASON_SQL),
    (ratings_jobs.profile_ratings, ratings_jobs.RATINGS_PROFILE_SQL),
    (ratings_jobs.count_ratings, ratings_jobs.RATING_COUNT_SQL),
    (ratings_jobs.count_distinct_users, ratings_jobs.DISTINCT_USERS_SQL),
    (ratings_jobs.count_distinct_items, ratings_jobs.DISTINCT_ITEMS_SQL),
    (ratings_jobs.rating_matrix_shape, ratings_jobs.MATRIX_SHAPE_SQL),
    (ratings_jobs.rating_matrix_density, ratings_jobs.MATRIX_DENSITY_SQL),
    (ratings_jobs.pairs_to_score, ratings_jobs.CANDIDATE_PAIRS_SQL),
    (ratings_jobs.sparse_rating_matrix, ratings_jobs.RATING_MATRIX_SQL),
    (ratings_jobs.hashed_split, ratings_jobs.HASHED_SPLIT_SQL),
    (ratings_jobs.hashed_split_sizes, ratings_jobs.HASHED_SPLIT_SIZES_SQL),
    (ratings_jobs.time_split, ratings_jobs.TIME_SPLIT_SQL),
    (ratings_jobs.rating_value_histogram, ratings_jobs.RATING_HISTOGRAM_SQL),
    (ratings_jobs.ratings_quality, ratings_jobs.RATINGS_QUALITY_SQL),
    (ratings_jobs.user_activity, ratings_jobs.USER_ACTIVITY_SQL),
    (ratings_jobs.item_popularity, ratings_jobs.ITEM_POPULARITY_SQL),
    (ratings_jobs.popular_items, ratings_jobs.POPULAR_ITEMS_SQL),
    (ratings_jobs.items_rated_together, ratings_jobs.ITEMS_RATED_TOGETHER_SQL),
    (ratings_jobs.monthly_volume, ratings_jobs.MONTHLY_VOLUME_SQL),
    (ratings_jobs.latest_rating_per_pair, ratings_jobs.LATEST_RATING_PER_PAIR_SQL),
    (training_jobs.initial_factors, training_jobs.HASHED_INITIAL_FACTORS_SQL),
    (training_jobs.random_factor_baseline, training_jobs.RANDOM_FACTOR_BASELINE_SQL),
    (training_jobs.mean_rating_baseline, training_jobs.MEAN_RATING_BASELINE_SQL),
    (training_jobs.damped_bias_baseline, training_jobs.DAMPED_BIASES_SQL),
    (scoring_jobs.score_ratings, scoring_jobs.SCORED_RATINGS_SQL),
    (scoring_jobs.saved_model_error, scoring_jobs.SAVED_MODEL_ERROR_SQL),
    (scoring_jobs.join_predictions, scoring_jobs.JOINED_PREDICTIONS_SQL),
    (scoring_jobs.preview_predictions, scoring_jobs.PREDICTION_PREVIEW_SQL),
    (scoring_jobs.sample_predictions, scoring_jobs.PREDICTION_SAMPLE_SQL),
    (scoring_jobs.objective_value, scoring_jobs.REGULARIZED_LOSS_SQL),
    (scoring_jobs.objective_gradients, scoring_jobs.LOSS_GRADIENTS_SQL),
    (scoring_jobs.check_saved_model, scoring_jobs.MODEL_CHECK_SQL),
    (scoring_jobs.score_requests, scoring_jobs.REQUEST_SCORES_SQL),
    (scoring_jobs.unservable_requests, scoring_jobs.UNSERVABLE_REQUESTS_SQL),
    (scoring_jobs.error_by_rating_value, scoring_jobs.ERROR_BY_RATING_SQL),
    (scoring_jobs.error_by_activity, scoring_jobs.ERROR_BY_ACTIVITY_SQL),
    (scoring_jobs.recommendations, scoring_jobs.TOP_K_RECOMMENDATIONS_SQL),
    (scoring_jobs.recommendations_for_requests, scoring_jobs.REQUESTED_RECOMMENDATIONS_SQL),
    (scoring_jobs.evaluate_rankings, scoring_jobs.RANKING_QUALITY_SQL),
    (scoring_jobs.item_neighbours, scoring_jobs.SIMILAR_ITEMS_SQL),
    (change_jobs.deduplicated_changes, change_jobs.DEDUPLICATED_CHANGES_SQL),
    (change_jobs.merged_ratings, change_jobs.MERGED_RATINGS_SQL),
    (change_jobs.ratings_as_of, change_jobs.RATINGS_AS_OF_SQL),
    (change_jobs.late_changes, change_jobs.LATE_CHANGES_BY_DAY_SQL),
    (stream_jobs.ingest_stream, ratings_jobs.PARSED_RATING_LINES_SQL),
    (stream_jobs.profile_stream, stream_jobs.STREAMED_PROFILE_SQL),
    (stream_jobs.merge_stream, change_jobs.MERGED_RATINGS_SQL),
    (stream_jobs.change_counts_stream, stream_jobs.CHANGE_COUNTS_BY_HOUR_SQL),
    (stream_jobs.trending_stream, stream_jobs.TRENDING_ITEMS_BY_DAY_SQL),
    (stream_jobs.scoring_stream, scoring_jobs.REQUEST_SCORES_SQL),
    (approx_jobs.heavy_hitter_items, approx_jobs.HEAVY_ITEMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small).toPandas(), duckdb_result(sf_small, sql), rel=1e-9, abs_=1e-9)


ODD_CASES = CASES


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir).toPandas(), duckdb_result(odd_dir, sql), rel=1e-9, abs_=1e-9)
