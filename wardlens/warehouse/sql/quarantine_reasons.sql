-- uses: valid_hospitals, valid_readmissions, summary_candidates
WITH faulty_cells AS (
    SELECT *, concat_ws(' ', column_name[coalesce(length(measure_group) + 2, 1):],
                        CASE WHEN cleaned IS NULL THEN 'is missing'
                             WHEN kind = 'text' THEN 'is longer than ' || max_length
                             ELSE 'is no valid ' || replace(kind, 'decimal', 'decimal(6,4)') END)
                  AS fault
    FROM raw_cells
    WHERE is_faulty
), faults AS (
    SELECT if(source_table = 'raw_hospitals', 'dim_hospital', 'fact_readmission_detail')
               AS table_name, snapshot_at, fault, record_id
    FROM faulty_cells
    WHERE measure_group IS NULL
    UNION ALL
    SELECT 'fact_measure_summary', cell.snapshot_at, fault, record_id
    FROM faulty_cells cell JOIN summary_candidates USING (record_id)
    WHERE source_table = 'raw_hospitals'
        AND (column_name = 'facility_id' OR cell.measure_group IS NOT NULL)
    UNION ALL
    SELECT table_name, snapshot_at, 'facility_id is not a known hospital', record_id
    FROM (
        SELECT 'fact_measure_summary' AS table_name, snapshot_at, record_id, facility_id
        FROM summary_candidates
        WHERE NOT is_faulty
        UNION ALL
        SELECT 'fact_readmission_detail', snapshot_at, record_id, facility_id
        FROM valid_readmissions
    ) ANTI JOIN valid_hospitals USING (facility_id)
)
SELECT table_name, snapshot_at, fault, count(DISTINCT record_id) AS records,
       min(record_id) AS first_record_id
FROM faults
GROUP BY ALL
