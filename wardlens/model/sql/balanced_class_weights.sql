-- uses: complete_rows
WITH sizes AS (
    SELECT risk_tier, count(*) AS m, sum(count(*)) OVER () AS n, n * 3 // 4 AS t
    FROM complete_rows
    GROUP BY risk_tier
), quotas AS (
    SELECT risk_tier, t,
           t * m // n + (row_number() OVER (ORDER BY t * m % n DESC, risk_tier)
                         <= t - sum(t * m // n) OVER ())::INT AS quota
    FROM sizes
)
SELECT risk_tier, quota::BIGINT AS training_rows, t / (quota * count(*) OVER ()) AS weight
FROM quotas
WHERE quota > 0
