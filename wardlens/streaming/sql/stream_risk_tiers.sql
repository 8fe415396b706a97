-- uses: newest_readmissions
SELECT facility_id, facility_name, state, n AS conditions_over_expected, conditions_reported,
       CASE WHEN n >= 4 THEN 'High' WHEN n >= 2 THEN 'Medium' ELSE 'Low' END AS risk_tier
FROM (
    SELECT facility_id, count(*) FILTER (excess_readmission_ratio > 1) AS n,
           count(*) AS conditions_reported
    FROM newest_readmissions
    GROUP BY facility_id
) JOIN dim_hospital USING (facility_id)
