-- Each delivery's parties, column names and missing required columns.
-- uses: delivery_fields
WITH parts AS (
    SELECT delivery_id, source_file, arrived_at, age,
           count(*) FILTER (section = 1) AS header_width,
           list(regexp_replace(value, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') ORDER BY field_no) FILTER (section = 2) AS header,
           coalesce(list(value ORDER BY field_no) FILTER (section = 3 AND row_no = 0), []) AS names
    FROM ranked_deliveries LEFT JOIN delivery_fields USING (delivery_id)
    GROUP BY ALL
)
SELECT *,
       coalesce(header[1], '') AS agency,
       coalesce(nullif(header[6], ''), if(contains(header[4], 'Est'), '', header[4]), '') AS client,
       [name FOR name IN ['id_contrattirighe', 'timerange2', 'dateschedule', 'IMPORTO2', 'nome2']
           IF NOT list_contains(names, name)] AS missing
FROM parts
