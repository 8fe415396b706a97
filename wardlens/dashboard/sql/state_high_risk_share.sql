SELECT state, count(facility_id) AS total_hospitals,
       count(*) FILTER (risk_tier = 'High') AS high_risk_hospitals,
       100 * high_risk_hospitals / nullif(total_hospitals, 0) AS pct_high_risk
FROM modeling_dataset
WHERE state IS NOT NULL
GROUP BY state
