WITH periods AS (
    SELECT facility_id, start_date, count(*) FILTER (excess_readmission_ratio > 1) AS n,
           CASE WHEN n >= 4 THEN 'High' WHEN n >= 2 THEN 'Medium' ELSE 'Low' END AS tier
    FROM fact_readmission_detail
    GROUP BY facility_id, start_date
), moves AS (
    SELECT later.start_date, earlier.tier AS from_tier, later.tier AS to_tier, count(*) AS hospitals
    FROM periods later ASOF JOIN periods earlier
        ON later.facility_id = earlier.facility_id AND later.start_date > earlier.start_date
    GROUP BY ALL
)
SELECT *, 100 * hospitals / sum(hospitals) OVER (PARTITION BY start_date, from_tier)
              AS pct_of_from_tier
FROM moves
