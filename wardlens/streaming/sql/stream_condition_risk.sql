-- uses: valid_readmissions
SELECT snapshot_at, measure_name, count(*) AS records,
       count(*) FILTER (units > 10000) AS records_over,
       (sum(units) + sign(sum(units)) * 5 * count(*)) // (10 * count(*)) / 1000.0 AS avg_ratio
FROM (SELECT *, (excess_readmission_ratio * 10000)::BIGINT AS units FROM valid_readmissions)
WHERE units IS NOT NULL
GROUP BY snapshot_at, measure_name
