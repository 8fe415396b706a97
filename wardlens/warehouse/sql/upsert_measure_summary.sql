-- uses: load_measure_summary
WITH changed AS (FROM load_measure_summary EXCEPT FROM fact_measure_summary)
SELECT changed.*, if(stored.facility_id IS NULL, 'inserted', 'updated') AS action
FROM changed LEFT JOIN fact_measure_summary stored USING (facility_id, measure_group)
UNION ALL
SELECT *, 'unchanged' FROM fact_measure_summary ANTI JOIN changed USING (facility_id, measure_group)
