SELECT facility_id, detail.state AS detail_state, hospital.state AS hospital_state,
       count(*) AS detail_rows
FROM fact_readmission_detail detail JOIN dim_hospital hospital USING (facility_id)
WHERE detail.state IS DISTINCT FROM hospital.state
GROUP BY ALL
