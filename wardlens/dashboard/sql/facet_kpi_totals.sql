-- uses: opening_rows
SELECT ['state_ownership', 'state', 'ownership', 'all'][grouping(state, hospital_ownership) + 1]
           AS level,
       state, hospital_ownership, count(*) AS hospitals_shown,
       count(*) FILTER (risk_tier = 'High') AS high_risk,
       100 * (high_risk / nullif(hospitals_shown, 0)) AS pct_high_risk,
       count(DISTINCT state) AS states_covered
FROM opening_rows
GROUP BY CUBE (state, hospital_ownership)
HAVING (grouping(state) = 1 OR state IS NOT NULL)
   AND (grouping(hospital_ownership) = 1 OR hospital_ownership IS NOT NULL)
