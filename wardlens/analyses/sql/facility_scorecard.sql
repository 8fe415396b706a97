-- uses: tiers_by_facility, reported_ratios
SELECT facility_id, facility_name, state, worse_mortality, worse_readmission, worse_safety,
       coalesce(conditions_reported, 0) AS conditions_reported,
       coalesce(conditions_over_expected, 0) AS conditions_over_expected,
       risk_tier, worst_measure, worst_ratio
FROM dim_hospital
LEFT JOIN tiers_by_facility USING (facility_id)
LEFT JOIN (
    SELECT facility_id,
           max(count_worse) FILTER (measure_group = 'mortality') AS worse_mortality,
           max(count_worse) FILTER (measure_group = 'readmission') AS worse_readmission,
           max(count_worse) FILTER (measure_group = 'safety') AS worse_safety
    FROM fact_measure_summary
    GROUP BY facility_id
) USING (facility_id)
LEFT JOIN (
    SELECT facility_id, measure_name AS worst_measure, ratio AS worst_ratio
    FROM reported_ratios
    QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY ratio DESC, measure_name) = 1
) USING (facility_id)
