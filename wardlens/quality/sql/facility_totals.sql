SELECT facility_id, facility_name, state, hospital_overall_rating,
       coalesce(summaries, 0) AS summary_rows, coalesce(details, 0) AS detail_rows,
       coalesce(worse_ratios, 0) AS conditions_over_expected, total_worse, total_discharges
FROM dim_hospital
LEFT JOIN (
    SELECT facility_id, count(*) AS summaries, sum(count_worse)::BIGINT AS total_worse
    FROM fact_measure_summary GROUP BY ALL
) USING (facility_id)
LEFT JOIN (
    SELECT facility_id, count(*) AS details,
           count(*) FILTER (excess_readmission_ratio > 1) AS worse_ratios,
           sum(number_of_discharges)::BIGINT AS total_discharges
    FROM fact_readmission_detail GROUP BY ALL
) USING (facility_id)
