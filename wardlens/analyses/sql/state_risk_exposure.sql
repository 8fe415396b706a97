-- uses: reported_ratios
SELECT state, count(*) AS hospitals_reporting, count_if(worst > 1)::BIGINT AS hospitals_at_risk,
       (2000 * hospitals_at_risk + count(*)) // (2 * count(*)) / 10.0 AS pct_hospitals_at_risk
FROM (SELECT state, facility_id, max(ratio) AS worst FROM reported_ratios GROUP BY ALL)
GROUP BY state
ORDER BY 4 DESC, state NULLS LAST
LIMIT 15
