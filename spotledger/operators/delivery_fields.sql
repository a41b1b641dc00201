-- Every CSV field of every delivery: of line 1 (section 1), line 2 (section 2) and the detail table (section 3).
-- uses: ranked_deliveries
WITH sections AS (
    SELECT delivery_id,
           unnest([1, 2, 3]) AS section,
           unnest([ltrim(lines[1], chr(65279)), lines[2], array_to_string(lines[4:], chr(10))]) || chr(10) AS text
    FROM ranked_deliveries
), lists AS (
    SELECT delivery_id, section, regexp_extract_all(text, '(?:"(?:[^"]|"")*")?[^,\n]*[,\n]') AS tokens FROM sections
), tokens AS (
    SELECT delivery_id, section, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM lists
), marked AS (
    SELECT *,
           regexp_replace(token, '(,|\r?\n)$', '') AS field,
           ends_with(lag(token, 1, chr(10)) OVER (PARTITION BY delivery_id, section ORDER BY place), chr(10)) AS opens
    FROM tokens
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY delivery_id, section ORDER BY place) - 1 AS row_no
    FROM marked
    WHERE NOT (opens AND NOT ends_with(token, ',') AND if(section = 3, trim(field, ' ' || chr(9)), field) = '')
)
SELECT delivery_id, section, row_no,
       row_number() OVER (PARTITION BY delivery_id, section, row_no ORDER BY place) AS field_no,
       if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field) AS value
FROM numbered
