-- The detail records of every delivery, bound by column name.
-- uses: delivery_outlines
WITH records AS (
    SELECT delivery_id, row_no,
           list(if(value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                             '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), NULL, value)
                ORDER BY field_no) AS fields
    FROM delivery_fields
    WHERE section = 3 AND row_no > 0
    GROUP BY ALL
)
SELECT delivery_id, source_file, row_no,
       fields[list_position(names, 'id_contrattirighe')] AS id_contrattirighe,
       fields[list_position(names, 'Textbox14')] AS textbox14,
       fields[list_position(names, 'duration3')] AS duration3,
       fields[list_position(names, 'IMPORTO2')] AS importo2,
       fields[list_position(names, 'nome2')] AS nome2,
       fields[list_position(names, 'dateschedule')] AS dateschedule,
       fields[list_position(names, 'timerange2')] AS timerange2,
       fields[list_position(names, 'airtimep')] AS airtimep,
       fields[list_position(names, 'bookingcode2')] AS bookingcode2,
       fields[list_position(names, 'rowdescription')] AS rowdescription
FROM records JOIN delivery_outlines USING (delivery_id)
