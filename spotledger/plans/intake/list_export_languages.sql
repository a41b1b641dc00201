-- uses: delivery_outlines
SELECT source_file, row_no, value AS description,
       CASE WHEN contains(value, 'Chinese') THEN 'M' WHEN contains(value, 'Filipino') THEN 'T'
            WHEN contains(value, 'Hmong') THEN 'Hm' WHEN contains(value, 'South Asian') THEN 'SA'
            WHEN contains(value, 'Vietnamese') THEN 'V' ELSE 'E' END AS lang
FROM delivery_outlines JOIN delivery_fields USING (delivery_id)
WHERE age = 1 AND section = 3 AND row_no > 0 AND field_no = header_width + 4
