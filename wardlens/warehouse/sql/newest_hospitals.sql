-- uses: valid_hospitals
SELECT *
FROM valid_hospitals
QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY snapshot_at DESC, record_id DESC) = 1
