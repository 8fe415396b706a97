-- uses: readmission_measures
SELECT hospital_overall_rating, count(*) AS num_hospitals,
       (200 * sum(count_worse) + sign(sum(count_worse)) * count(count_worse))
           // (2 * count(count_worse)) / 100.0 AS avg_worse_readmission_measures
FROM readmission_measures
WHERE hospital_overall_rating IS NOT NULL
GROUP BY ALL
ORDER BY 1
