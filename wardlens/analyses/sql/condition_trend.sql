SELECT *, observed_rate - lag(observed_rate) OVER (PARTITION BY measure_name ORDER BY start_date)
              AS rate_change
FROM (
    SELECT measure_name, start_date, count(excess_readmission_ratio) AS hospitals_reporting,
           count(*) FILTER (excess_readmission_ratio > 1) AS hospitals_worse_than_expected,
           100 * sum(number_of_readmissions) FILTER (number_of_discharges IS NOT NULL)
               / nullif(sum(number_of_discharges) FILTER (number_of_readmissions IS NOT NULL), 0)
               AS observed_rate
    FROM fact_readmission_detail
    GROUP BY measure_name, start_date
)
