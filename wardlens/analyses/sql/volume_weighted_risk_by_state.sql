-- uses: reported_ratios
SELECT state,
       (row_number() OVER (PARTITION BY state ORDER BY weighted_ratio DESC, facility_id))::INT
           AS position,
       facility_id, weighted_ratio, total_discharges
FROM (
    SELECT facility_id, sum(units * number_of_discharges) AS weighted,
           sum(number_of_discharges)::BIGINT AS total_discharges,
           (weighted + sign(weighted) * 5 * total_discharges) // (10 * total_discharges) / 1000.0
               AS weighted_ratio
    FROM reported_ratios
    WHERE number_of_discharges > 0
    GROUP BY facility_id
) JOIN dim_hospital USING (facility_id)
WHERE total_discharges > 100
QUALIFY position <= 25
