-- Each response with its shape and, if it is a page, its records.
SELECT * EXCLUDE (doc, items),
       CASE WHEN body IS NULL THEN 'no_body'
            WHEN doc IS NULL THEN 'invalid'
            WHEN items IS NULL OR len([1 FOR item IN items
                IF json_type(item) IS DISTINCT FROM 'OBJECT']) > 0 THEN 'other'
            WHEN json_type(doc) = 'ARRAY' THEN 'bare'
            ELSE 'wrapped' END AS shape,
       CASE WHEN shape IN ('bare', 'wrapped') THEN items END AS records
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc,
           CASE WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]')
                WHEN json_type(doc, '$.results') IN ('ARRAY', 'NULL') OR json(doc)::VARCHAR = '{}'
                THEN json_extract(doc, '$.results[*]') END AS items
    FROM api_responses
)
