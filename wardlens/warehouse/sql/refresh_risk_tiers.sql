-- uses: upsert_readmission_detail, tiers_by_facility
SELECT facility_id, conditions_over_expected AS old_over, new_over, risk_tier AS old_tier,
       CASE WHEN new_over >= 4 THEN 'High' WHEN new_over >= 2 THEN 'Medium' ELSE 'Low' END
           AS new_tier
FROM (
    SELECT facility_id, count(*) FILTER (excess_readmission_ratio > 1) AS new_over
    FROM upsert_readmission_detail SEMI JOIN dim_hospital USING (facility_id)
    GROUP BY facility_id
) LEFT JOIN tiers_by_facility USING (facility_id)
WHERE old_tier IS DISTINCT FROM new_tier
