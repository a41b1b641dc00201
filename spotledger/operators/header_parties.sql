-- The agency and the client in each landed header.
WITH trimmed AS (
    SELECT source_file,
           [coalesce(regexp_replace(field, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
               FOR field IN [textbox180, textbox171, textbox172]] AS fields
    FROM order_headers
)
SELECT source_file, fields[1] AS agency,
       if(fields[2] = '' AND NOT contains(fields[3], 'Est'), fields[3], fields[2]) AS client
FROM trimmed
