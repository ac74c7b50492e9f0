"""Every job of the library by name, for the command line and the test-suite."""

from __future__ import annotations

from .plans import (cleaning, deliveries, ingest, modeling, profiling,
                    training)

JOBS = {
    # readers and books
    "parse_location": cleaning.parse_location,
    "split_location_raw": cleaning.split_location_raw,
    "impute_location": cleaning.impute_location,
    "prepare_users": cleaning.prepare_users,
    "prepare_books": cleaning.prepare_books,
    "first_category": cleaning.first_category,
    "parse_category_list": cleaning.parse_category_list,
    "clean_text": cleaning.clean_text,
    "text_lengths": cleaning.text_lengths,
    "url_domain": cleaning.url_domain,
    "canonical_books": cleaning.canonical_books,
    "book_age": cleaning.book_age,
    "catalog_counts": cleaning.catalog_counts,
    "review_counts": cleaning.review_counts,
    "age_bins": profiling.age_bins,
    # profiling
    "table_overview": profiling.table_overview,
    "missing_profile": profiling.missing_profile,
    "co_missing": profiling.co_missing,
    "missing_mask_sample": profiling.missing_mask_sample,
    "describe_numeric": profiling.describe_numeric,
    "distinct_counts": profiling.distinct_counts,
    "duplicate_keys": profiling.duplicate_keys,
    "value_distribution": profiling.value_distribution,
    "histogram": profiling.histogram,
    "iqr_outliers": profiling.iqr_outliers,
    "entity_rating_stats": profiling.entity_rating_stats,
    "group_size_stats": profiling.group_size_stats,
    "matrix_sparsity": profiling.matrix_sparsity,
    "cold_start_share": profiling.cold_start_share,
    "rating_bands": profiling.rating_bands,
    "user_history": profiling.user_history,
    "country_age_stats": profiling.country_age_stats,
    "yearly_trend": profiling.yearly_trend,
    "top_publisher_trend": profiling.top_publisher_trend,
    "category_frequency": profiling.category_frequency,
    "category_mean_year": profiling.category_mean_year,
    "rating_pivot": profiling.rating_pivot,
    "ratings_summary": profiling.ratings_summary,
    "users_summary": profiling.users_summary,
    "books_summary": profiling.books_summary,
    "top_k_values": profiling.top_k_values,
    "top_k_per_user": profiling.top_k_per_user,
    "ecdf": profiling.ecdf,
    "cumulative_coverage": profiling.cumulative_coverage,
    # model inputs
    "context_join": modeling.context_join,
    "build_vocab": modeling.build_vocab,
    "label_encode": modeling.label_encode,
    "field_offsets": modeling.field_offsets,
    "request_drift": modeling.request_drift,
    "sparse_user_vectors": modeling.sparse_user_vectors,
    "holdout_split": modeling.holdout_split,
    "kfold_assign": modeling.kfold_assign,
    "sample_users": modeling.sample_users,
    # ratings that arrive in deliveries
    "refresh_reader_factors": deliveries.refresh_reader_factors,
    "rolling_backtest": deliveries.rolling_backtest,
    # models
    "context_feature_table": training.context_feature_table,
    "fit_mf": training.fit_mf,
    "fit_fm": training.fit_fm,
    "fit_gbt_categorical": training.fit_gbt_categorical,
    "fit_gbt_ordinal": training.fit_gbt_ordinal,
    "train_predict_submission": training.train_predict_submission,
    "kfold_oof_run": training.kfold_oof_run,
    "score_saved_model": training.score_saved_model,
    "feature_importance": training.feature_importance,
    "validation_curve": training.validation_curve,
    "tune_search": training.tune_search,
    "tune_search_budget": training.tune_search_budget,
    "model_holdout_report": training.model_holdout_report,
    "ensemble_run": training.ensemble_run,
    # ingestion
    "ingest_ratings_feed": ingest.ingest_ratings_feed,
    "ingest_catalog": ingest.ingest_catalog,
    "ingest_readers": ingest.ingest_readers,
    "rating_upsert_merge": ingest.rating_upsert_merge,
    "cover_image_ingest": ingest.cover_image_ingest,
    "cover_image_tensors": ingest.cover_image_tensors,
}
