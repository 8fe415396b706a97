SELECT measure_group, count(*) AS hospitals,
       CASE WHEN min(stars) < max(stars) AND min(count_worse) < max(count_worse)
            THEN corr(count_worse, stars) END AS correlation,
       CASE WHEN min(stars) < max(stars) THEN regr_slope(count_worse, stars) END AS worse_per_star
FROM fact_measure_summary
JOIN (SELECT facility_id, hospital_overall_rating AS stars FROM dim_hospital) USING (facility_id)
WHERE stars IS NOT NULL AND count_worse IS NOT NULL
GROUP BY measure_group
