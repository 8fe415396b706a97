-- uses: load_readmission_detail
WITH changed AS (FROM load_readmission_detail EXCEPT FROM fact_readmission_detail)
SELECT changed.*, if(stored.facility_id IS NULL, 'inserted', 'updated') AS action
FROM changed LEFT JOIN fact_readmission_detail stored USING (facility_id, measure_name, start_date)
UNION ALL
SELECT *, 'unchanged'
FROM fact_readmission_detail ANTI JOIN changed USING (facility_id, measure_name, start_date)
