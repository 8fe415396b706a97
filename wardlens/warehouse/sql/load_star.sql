-- uses: valid_hospitals, valid_readmissions, summary_candidates
-- A candidate's facility and key are null if it is invalid.
WITH candidates AS (
    SELECT 'dim_hospital' AS table_name, 1 AS copies, valid.facility_id, [valid.facility_id] AS key
    FROM raw_hospitals LEFT JOIN valid_hospitals valid USING (record_id)
    UNION ALL
    SELECT 'fact_measure_summary', copies, if(is_faulty, NULL, facility_id),
           [facility_id, measure_group]
    FROM summary_candidates
    UNION ALL
    SELECT 'fact_readmission_detail', 1, valid.facility_id,
           [valid.facility_id, valid.measure_name, valid.start_date::VARCHAR]
    FROM raw_readmissions LEFT JOIN valid_readmissions valid USING (record_id)
    UNION ALL
    SELECT unnest(['dim_hospital', 'fact_measure_summary', 'fact_readmission_detail']),
           0, NULL, NULL
), judged AS (
    SELECT *, CASE WHEN facility_id IS NULL THEN 'invalid'
                   WHEN facility_id IN (SELECT facility_id FROM valid_hospitals) THEN 'kept'
                   ELSE 'orphaned' END AS fate
    FROM candidates
)
SELECT table_name, sum(copies)::BIGINT AS rows_in,
       sum(if(fate = 'invalid', copies, 0))::BIGINT AS rows_invalid,
       sum(if(fate = 'orphaned', copies, 0))::BIGINT AS rows_orphaned,
       sum(if(fate = 'kept', copies, 0))::BIGINT - count(DISTINCT key) FILTER (fate = 'kept')
           AS rows_superseded,
       count(DISTINCT key) FILTER (fate = 'kept') AS rows_loaded
FROM judged
GROUP BY table_name
