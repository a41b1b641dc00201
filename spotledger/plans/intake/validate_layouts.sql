-- uses: delivery_outlines
WITH layouts AS (
    SELECT *,
           ['id_contrattirighe', 'timerange2', 'dateschedule', 'IMPORTO2', 'nome2'] AS required,
           ['Textbox14', 'duration3', 'airtimep', 'bookingcode2', 'rowdescription'] AS optional,
           [name FOR name IN names IF regexp_matches(name, 'Textbox97|tot|Textbox61|Textbox53')] AS dropped
    FROM delivery_outlines
    WHERE age = 1
)
SELECT source_file, len(missing) = 0 AS layout_ok, len(names)::INT AS column_count,
       coalesce(array_to_string(missing, ','), '') AS missing_columns,
       coalesce(array_to_string([n FOR n IN optional IF NOT list_contains(names, n)], ','), '') AS missing_optional,
       coalesce(array_to_string(dropped, ','), '') AS dropped_columns,
       coalesce(array_to_string([n FOR n IN names IF NOT list_contains(required || optional || dropped, n)], ','), '')
           AS unknown_columns
FROM layouts
