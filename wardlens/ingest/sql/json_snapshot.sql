-- uses: record_fields
SELECT pull_id, field,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS occurrences, sum(if(kind = 'VARCHAR', length(cell), 0))::BIGINT AS characters
FROM record_fields
GROUP BY ALL
