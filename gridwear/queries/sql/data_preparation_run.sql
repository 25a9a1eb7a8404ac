-- The size of each table that the first stage stores.
-- Uses: survival_base, temporal_issues, duration_outliers, missingness_report, missingness_by_type
SELECT 'run_metadata' AS output_name, 4::BIGINT AS row_count, NULL::BIGINT AS asset_count
UNION ALL SELECT 'clean_fault_events', count(), count(DISTINCT asset_id) FROM clean_fault_events
UNION ALL SELECT 'clean_register', count(), count(DISTINCT asset_id) FROM clean_register
UNION ALL SELECT 'asset_master', count(), count(DISTINCT asset_id) FROM asset_master
UNION ALL SELECT 'survival_base', count(), count(DISTINCT asset_id) FROM survival_base
UNION ALL SELECT 'temporal_issues', count(), count(DISTINCT asset_id) FROM temporal_issues
UNION ALL SELECT 'duration_outliers', count(), count(DISTINCT asset_id) FROM duration_outliers
UNION ALL SELECT 'extreme_lifetimes', count(), count() FROM survival_base WHERE capped
UNION ALL SELECT 'missingness_report', count(), NULL FROM missingness_report
UNION ALL SELECT 'missingness_by_type', count(), NULL FROM missingness_by_type
