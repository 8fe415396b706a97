-- uses: valid_hospitals
WITH kept AS (
    SELECT *, (hospital_ownership, hospital_type, emergency_services, hospital_overall_rating)
                  AS traits
    FROM valid_hospitals
    QUALIFY record_id = max(record_id) OVER (PARTITION BY facility_id, snapshot_at)
), starts AS (
    FROM kept
    QUALIFY traits IS DISTINCT FROM lag(traits) OVER (PARTITION BY facility_id ORDER BY snapshot_at)
)
SELECT facility_id, (row_number() OVER life)::INT AS version_no, hospital_ownership, hospital_type,
       emergency_services, hospital_overall_rating, snapshot_at AS valid_from,
       lead(snapshot_at) OVER life AS valid_to
FROM starts
WINDOW life AS (PARTITION BY facility_id ORDER BY snapshot_at)
