-- Every facility with detail rows: its counts, its discharges and its tier.
SELECT facility_id, count(*) FILTER (excess_readmission_ratio > 1) AS conditions_over_expected,
       count(*) AS conditions_reported, sum(number_of_discharges)::BIGINT AS total_discharges,
       CASE WHEN conditions_over_expected >= 4 THEN 'High'
            WHEN conditions_over_expected >= 2 THEN 'Medium' ELSE 'Low' END AS risk_tier
FROM fact_readmission_detail
GROUP BY facility_id
