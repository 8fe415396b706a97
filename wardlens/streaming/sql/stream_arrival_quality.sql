-- uses: valid_readmissions
SELECT received_at::DATE AS received_on,
       CASE WHEN valid.facility_id IS NULL THEN 'invalid'
            WHEN hospital.facility_id IS NULL THEN 'orphaned' ELSE 'accepted' END AS outcome,
       count(*) AS row_count,
       count(*) FILTER (received_at - raw.snapshot_at > INTERVAL 168 HOURS) AS late_rows
FROM raw_readmissions raw
LEFT JOIN valid_readmissions valid USING (record_id)
LEFT JOIN dim_hospital hospital ON hospital.facility_id = valid.facility_id
GROUP BY received_on, outcome
