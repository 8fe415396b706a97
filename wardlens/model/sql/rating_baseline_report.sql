-- uses: complete_rows
WITH guesses AS (
    SELECT risk_tier AS actual,
           CASE WHEN hospital_overall_rating >= 4 THEN 'Low'
                WHEN hospital_overall_rating = 3 THEN 'Medium' ELSE 'High' END AS guess
    FROM complete_rows
), scores AS (
    SELECT tier, coalesce(avg((actual = guess)::INT) FILTER (guess = tier), 0) AS p,
           coalesce(avg((actual = guess)::INT) FILTER (actual = tier), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
           (count(*) FILTER (actual = tier))::DOUBLE AS n
    FROM (SELECT *, unnest(list_distinct([actual, guess])) AS tier FROM guesses)
    GROUP BY tier
)
SELECT *
FROM (
    SELECT tier AS report_row, p AS "precision", r AS recall, f AS f1_score, n AS support
    FROM scores
    UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n) FROM scores
    UNION ALL SELECT 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n),
                     sum(n) FROM scores
    UNION ALL SELECT 'accuracy', a, a, a, a
    FROM (SELECT avg((actual = guess)::INT) AS a FROM guesses)
)
WHERE support IS NOT NULL
