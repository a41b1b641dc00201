-- uses: billed_spots, apply_language_overrides
SELECT source_file, count(*) AS total_spots, sum(gross_rate) AS total_gross,
       total_gross::DOUBLE / total_spots AS average_gross, count(DISTINCT [program]) AS unique_programs,
       min(air_date) AS earliest, max(air_date) AS latest, (latest - earliest + 1)::INT AS total_days,
       array_to_string([e.key || '=' || e.value FOR e IN list_sort(map_entries(histogram(detected_lang)))], ',')
           AS detected_languages,
       array_to_string([e.key || '=' || e.value FOR e IN list_sort(map_entries(histogram(lang)))], ',')
           AS final_languages,
       is_preset
FROM billed_spots JOIN apply_language_overrides USING (source_file, row_no)
GROUP BY source_file, is_preset
