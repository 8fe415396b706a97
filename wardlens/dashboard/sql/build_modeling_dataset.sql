-- uses: tiers_by_facility
SELECT nullif(facility_id, '') AS facility_id, nullif(facility_name, '') AS facility_name,
       nullif(state, '') AS state, nullif(hospital_ownership, '') AS hospital_ownership,
       nullif(hospital_type, '') AS hospital_type, emergency_services, hospital_overall_rating,
       total_discharges, conditions_reported, conditions_over_expected, risk_tier
FROM dim_hospital JOIN tiers_by_facility USING (facility_id)
