-- uses: readmission_measures
-- Whole-number division rounds the exact mean once, halves away from zero.
SELECT hospital_ownership, num_hospitals,
       (200 * worse + sign(worse) * worse_n) // (2 * worse_n) / 100.0 AS avg_worse_measures,
       (200 * better + sign(better) * better_n) // (2 * better_n) / 100.0 AS avg_better_measures
FROM (
    SELECT hospital_ownership, count(*) AS num_hospitals,
           sum(count_worse) AS worse, count(count_worse) AS worse_n,
           sum(count_better) AS better, count(count_better) AS better_n
    FROM readmission_measures
    GROUP BY ALL
)
ORDER BY 3 DESC NULLS FIRST, hospital_ownership NULLS LAST
