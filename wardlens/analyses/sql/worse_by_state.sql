-- uses: readmission_measures
SELECT state, count(*) AS hospitals_with_worse_readmissions,
       sum(count_worse)::BIGINT AS total_worse_measures
FROM readmission_measures
WHERE count_worse > 0
GROUP BY ALL
ORDER BY 2 DESC, state NULLS LAST
LIMIT 15
