-- uses: read_modeling_csv
SELECT count(*) FILTER (is_shown) AS hospitals_shown,
       count(*) FILTER (risk_tier = 'High') AS high_risk,
       100 * (high_risk / nullif(hospitals_shown, 0)) AS pct_high_risk,
       count(DISTINCT state) FILTER (is_shown) AS states_covered,
       count(DISTINCT facility_name) FILTER (is_shown) AS name_options,
       count(DISTINCT state) AS state_options,
       count(DISTINCT hospital_ownership) AS ownership_options,
       count(state || facility_id) AS mapped_hospitals,
       count(*) FILTER (is_complete) * 3 // 4 AS training_rows,
       (count(*) FILTER (is_complete) + 3) // 4 AS test_rows
FROM (
    SELECT *, risk_tier IN ('High', 'Medium', 'Low') AS is_shown,
           (hospital_ownership || hospital_type || emergency_services || hospital_overall_rating
               || total_discharges || conditions_reported || risk_tier) IS NOT NULL AS is_complete
    FROM read_modeling_csv
)
