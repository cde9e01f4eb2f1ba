"""Queries paired with the reference SQL that defines their expected results."""

from tillcast.queries import (
    diagnostics,
    diagnostics_sql,
    exports,
    exports_sql,
    features,
    features_sql,
    log,
    log_sql,
    models,
    models_sql,
    reports,
    reports_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
)

QUERY_SQL_PAIRS = [
    (exports.scan_transactions_csv, exports_sql.GOOD_RECORDS),
    (exports.parse_purchase_time, exports_sql.PURCHASE_TIMES),
    (exports.load_purchase_files, exports_sql.LOADED_PURCHASES),
    (exports.validate_purchase_files, exports_sql.FILE_VERDICTS),
    (exports.quarantine_bad_records, exports_sql.BAD_RECORDS),
    (exports.catalog_export_columns, exports_sql.COLUMN_CATALOG),
    (log.normalize_customer_key, log_sql.RECEIPT_KEYS),
    (log.normalize_customer_keys, log_sql.KEY_SPELLINGS),
    (log.format_customer_key, log_sql.DISPLAY_KEYS),
    (log.decode_online_flag, log_sql.ONLINE_FLAGS),
    (log.transaction_totals, log_sql.TRANSACTION_TOTALS),
    (log.history_as_of, log_sql.SCORING_HISTORY),
    (log.split_at_cutoff, log_sql.SLICE_SUMMARY),
    (log.transactions_by_time, log_sql.TRANSACTIONS_BY_TIME),
    (log.customer_timeline, log_sql.CUSTOMER_TIMELINE),
    (log.purchase_log_quality, log_sql.LOG_QUALITY),
    (steps.purchase_day, steps_sql.PURCHASES_WITH_DAY),
    (steps.distinct_purchase_days, steps_sql.DISTINCT_PURCHASE_DAYS),
    (steps.previous_purchase_days, steps_sql.PREVIOUS_PURCHASE_DAYS),
    (steps.purchase_day_differences, steps_sql.PURCHASE_DAY_DIFFERENCES),
    (steps.latest_purchase_row, steps_sql.LATEST_PURCHASE_ROWS),
    (steps.fill_sentinels, steps_sql.FILLED_DIFFERENCES),
    (steps.distinct_customers, steps_sql.PAST_CUSTOMERS),
    (steps.last_past_purchase, steps_sql.LAST_PAST_PURCHASES),
    (steps.first_future_purchase, steps_sql.FIRST_FUTURE_PURCHASES),
    (steps.next_purchase_gap, steps_sql.NEXT_PURCHASE_GAPS),
    (steps.attach_gap_to_customers, steps_sql.CUSTOMERS_WITH_GAP),
    (steps.attach_gap_stats, steps_sql.LATEST_ROWS_WITH_STATISTICS),
    (steps.attach_features, steps_sql.CUSTOMERS_WITH_FEATURES),
    (steps.purchase_label, steps_sql.PURCHASE_LABELS),
    (features.training_table, features_sql.TRAINING_TABLE),
    (features.documented_training_table, features_sql.DOCUMENTED_TRAINING_TABLE),
    (features.scoring_features, features_sql.SCORING_FEATURES),
    (features.consecutive_gap_features, features_sql.CONSECUTIVE_GAP_FEATURES),
    (features.recent_purchase_gaps, features_sql.RECENT_PURCHASE_GAPS),
    (features.calendar_week_label, features_sql.CALENDAR_WEEK_LABELS),
    (features.feature_target_projection, features_sql.MODEL_EXAMPLES),
    (features.training_table_backfill, features_sql.WEEKLY_TRAINING_TABLES),
    (features.request_point_in_time_features, features_sql.POINT_IN_TIME_FEATURES),
    (reports.weekly_sales, reports_sql.WEEKLY_SALES),
    (reports.weekly_sales_range, reports_sql.WEEKLY_SALES_RANGE),
    (reports.weekly_channel_mix, reports_sql.WEEKLY_CHANNEL_MIX),
    (reports.sales_seasonality, reports_sql.SALES_SEASONALITY),
    (reports.feed_lateness, reports_sql.FEED_LATENESS),
    (reports.purchases_per_customer, reports_sql.PURCHASES_PER_CUSTOMER),
    (reports.avg_quantity_per_customer, reports_sql.AVG_QUANTITY_PER_CUSTOMER),
    (reports.customer_span_weeks, reports_sql.CUSTOMER_SPAN_WEEKS),
    (reports.ranked_customer_curves, reports_sql.RANKED_CUSTOMER_CURVES),
    (reports.purchase_concentration, reports_sql.PURCHASE_CONCENTRATION),
    (reports.customer_weekly_activity, reports_sql.CUSTOMER_WEEKLY_ACTIVITY),
    (reports.gap_mean_std, reports_sql.GAP_MEAN_STD),
    (reports.cohort_retention, reports_sql.COHORT_RETENTION),
    (reports.weekly_customer_flow, reports_sql.WEEKLY_CUSTOMER_FLOW),
    (reports.repurchase_rate_by_gap, reports_sql.REPURCHASE_RATE_BY_GAP),
    (reports.time_to_next_purchase, reports_sql.TIME_TO_NEXT_PURCHASE),
    (diagnostics.label_definition_comparison, diagnostics_sql.LABEL_COMPARISON),
    (diagnostics.baseline_rule_backtest, diagnostics_sql.BASELINE_RULE_SCORES),
    (diagnostics.feature_profile, diagnostics_sql.FEATURE_PROFILE),
    (diagnostics.feature_drift, diagnostics_sql.FEATURE_DRIFT),
    (diagnostics.late_row_restatement, diagnostics_sql.LATE_ROW_RESTATEMENT),
    (models.fit_gaussian_nb, models_sql.GAUSSIAN_PARAMETERS),
    (upkeep.merge_feed_into_log, upkeep_sql.MERGED_LOG),
    (upkeep.incremental_feature_update, upkeep_sql.CURRENT_FEATURES),
    (upkeep.features_after_corrections, upkeep_sql.CORRECTED_FEATURES),
    (upkeep.roll_training_table_forward, upkeep_sql.ROLLED_TRAINING_TABLE),
    (upkeep.refresh_weekly_sales, upkeep_sql.REFRESHED_WEEKLY_SALES),
    (streams.stream_file_ingest, streams_sql.INGESTED_FILES),
    (streams.stream_feature_update, streams_sql.CURRENT_GAPS),
    (streams.stream_weekly_sales, streams_sql.WEEKLY_DELIVERIES),
    (streams.stream_customer_activity, streams_sql.FEED_CUSTOMER_ACTIVITY),
    (streams.stream_drop_resends, streams_sql.DISTINCT_PURCHASES),
    (streams.stream_weekly_labels, streams_sql.WEEKLY_LABELS),
    (streams.stream_request_outcomes, streams_sql.REQUEST_OUTCOMES),
]
