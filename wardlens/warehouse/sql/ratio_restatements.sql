-- uses: valid_readmissions
WITH kept AS (
    FROM valid_readmissions
    QUALIFY record_id = max(record_id) OVER (
        PARTITION BY facility_id, measure_name, start_date, snapshot_at)
)
SELECT facility_id, measure_name, start_date, snapshot_at,
       lag(excess_readmission_ratio) OVER life AS old_ratio, excess_readmission_ratio AS new_ratio,
       coalesce(old_ratio > 1, false) <> coalesce(new_ratio > 1, false) AS crossed
FROM kept
WINDOW life AS (PARTITION BY facility_id, measure_name, start_date ORDER BY snapshot_at)
QUALIFY row_number() OVER life > 1 AND old_ratio IS DISTINCT FROM new_ratio
