-- uses: valid_readmissions
SELECT * EXCLUDE (record_id, snapshot_at)
FROM valid_readmissions
QUALIFY row_number() OVER (
    PARTITION BY facility_id, measure_name, start_date ORDER BY snapshot_at DESC, record_id DESC
) = 1
