-- uses: reported_ratios
SELECT facility_id, measure_name, start_date, count(*) OVER period AS peers,
       rank() OVER (period ORDER BY ratio DESC) AS national_rank,
       rank() OVER (PARTITION BY measure_name, start_date, state ORDER BY ratio DESC) AS state_rank,
       100 * (rank() OVER (period ORDER BY ratio) - 1) / peers AS pct_below
FROM reported_ratios
WINDOW period AS (PARTITION BY measure_name, start_date)
