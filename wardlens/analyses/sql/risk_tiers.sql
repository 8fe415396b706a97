-- uses: tiers_by_facility
SELECT facility_id, facility_name, state, conditions_over_expected, conditions_reported, risk_tier
FROM tiers_by_facility JOIN dim_hospital USING (facility_id)
ORDER BY 4 DESC, facility_id
