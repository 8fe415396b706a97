-- uses: raw_cells
WITH ids AS (FROM raw_cells WHERE column_name = 'facility_id' AND cleaned IS NOT NULL)
SELECT cleaned AS facility_id, count(*) AS records, min(snapshot_at) AS first_snapshot_at,
       max(snapshot_at) AS last_snapshot_at,
       cleaned IN (SELECT cleaned FROM ids WHERE source_table = 'raw_hospitals') AS hospital_arrived
FROM ids
WHERE source_table = 'raw_readmissions' AND cleaned NOT IN (SELECT facility_id FROM dim_hospital)
GROUP BY cleaned
