-- Landed rows, which have no delivery_id, and the records of all deliveries, with the reason to drop each.
-- uses: delivery_records
SELECT *,
       CASE WHEN coalesce(id_contrattirighe, textbox14, duration3, importo2, nome2, dateschedule, timerange2,
                          airtimep, bookingcode2, textbox97, totale, rowdescription) IS NULL THEN 'empty'
            WHEN id_contrattirighe IS NULL OR timerange2 IS NULL OR dateschedule IS NULL THEN 'incomplete'
            WHEN contains(importo2, 'Textbox') THEN 'artifact'
            WHEN lower(dateschedule) = 'unplaced' THEN 'unplaced' END AS drop_reason
FROM (FROM raw_spots UNION ALL BY NAME FROM delivery_records)
