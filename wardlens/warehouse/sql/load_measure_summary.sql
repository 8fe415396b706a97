-- uses: summary_candidates
SELECT facility_id, measure_group,
       v['facility_measure_count']::SMALLINT AS facility_measure_count,
       v['group_measure_count']::SMALLINT AS group_measure_count,
       v['count_better']::SMALLINT AS count_better,
       v['count_no_different']::SMALLINT AS count_no_different,
       v['count_worse']::SMALLINT AS count_worse, v['group_footnote'] AS group_footnote
FROM summary_candidates SEMI JOIN dim_hospital USING (facility_id)
WHERE NOT is_faulty
QUALIFY row_number() OVER (
    PARTITION BY facility_id, measure_group ORDER BY snapshot_at DESC, record_id DESC
) = 1
