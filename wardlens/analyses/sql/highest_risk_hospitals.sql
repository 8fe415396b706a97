-- uses: reported_ratios
SELECT facility_name, state, hospital_ownership, n AS conditions_reported,
       (units + sign(units) * 5 * n) // (10 * n) / 1000.0 AS avg_excess_readmission_ratio,
       total_discharges
FROM (
    SELECT facility_id, count(*) AS n, sum(units) AS units,
           sum(number_of_discharges)::BIGINT AS total_discharges
    FROM reported_ratios
    GROUP BY ALL
) JOIN dim_hospital USING (facility_id)
WHERE total_discharges > 100
ORDER BY 5 DESC, facility_id
LIMIT 25
