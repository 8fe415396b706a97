-- uses: tiers_by_facility
WITH thresholds AS (
    SELECT unnest([0.95, 0.98, 1.00, 1.02, 1.05, 1.10])::DECIMAL(3, 2) AS threshold
), placed AS (
    SELECT threshold, facility_id, count(*) FILTER (excess_readmission_ratio > threshold) AS n,
           CASE WHEN n >= 4 THEN 'High' WHEN n >= 2 THEN 'Medium' ELSE 'Low' END AS tier
    FROM fact_readmission_detail SEMI JOIN dim_hospital USING (facility_id), thresholds
    GROUP BY threshold, facility_id
)
SELECT threshold, tier AS risk_tier, count(facility_id) AS hospitals,
       count(*) FILTER (tier <> usual.risk_tier) AS moved_in
FROM (SELECT threshold, unnest(['High', 'Medium', 'Low']) AS tier FROM thresholds)
LEFT JOIN placed USING (threshold, tier)
LEFT JOIN tiers_by_facility usual USING (facility_id)
GROUP BY threshold, tier
