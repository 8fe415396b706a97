-- uses: valid_readmissions
SELECT batches.*, hospital.facility_id IS NOT NULL AS known_facility,
       known_facility AND invalid_records = 0 AND duplicate_records = 0 AS accepted,
       if(accepted, records, 0) AS rows_written
FROM (
    SELECT id.snapshot_at, id.cleaned AS facility_id, count(*) AS records,
           count(*) - count(measure_name) AS invalid_records,
           count(measure_name) - count(DISTINCT measure_name || start_date) AS duplicate_records
    FROM raw_cells id LEFT JOIN valid_readmissions USING (record_id)
    WHERE source_table = 'raw_readmissions' AND column_name = 'facility_id'
    GROUP BY ALL
) batches LEFT JOIN dim_hospital hospital USING (facility_id)
