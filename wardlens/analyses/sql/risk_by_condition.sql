-- uses: reported_ratios
SELECT measure_name, count(*) AS hospitals_reporting,
       (sum(units) + sign(sum(units)) * 5 * count(*)) // (10 * count(*)) / 1000.0 AS avg_ratio,
       count_if(ratio > 1)::BIGINT AS hospitals_worse_than_expected
FROM reported_ratios
GROUP BY ALL
ORDER BY 3 DESC, measure_name
