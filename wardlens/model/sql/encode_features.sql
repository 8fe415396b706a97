-- uses: complete_rows
WITH terms AS (
    SELECT line_no, unnest([1, 2, 3, 4, 5, 6]) AS block,
           unnest(['hospital_ownership=' || hospital_ownership, 'hospital_type=' || hospital_type,
                   'emergency_services=' || emergency_services, 'hospital_overall_rating',
                   'total_discharges', 'conditions_reported']) AS feature,
           unnest([1, 1, 1, hospital_overall_rating, total_discharges, conditions_reported])::DOUBLE
               AS value
    FROM modeling_dataset
), numbered AS (
    SELECT feature, (row_number() OVER (ORDER BY block, feature) - 1)::INT AS feature_no
    FROM terms
    WHERE block > 3 OR line_no IN (SELECT line_no FROM complete_rows)
    GROUP BY block, feature
)
SELECT line_no, feature_no, feature, value FROM terms JOIN numbered USING (feature)
