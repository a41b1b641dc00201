-- uses: billed_spots
SELECT source_file, line, market, date_trunc('week', air_date)::DATE AS week_start,
       count(*) FILTER (isodow(air_date) = 1) AS mon, count(*) FILTER (isodow(air_date) = 2) AS tue,
       count(*) FILTER (isodow(air_date) = 3) AS wed, count(*) FILTER (isodow(air_date) = 4) AS thu,
       count(*) FILTER (isodow(air_date) = 5) AS fri, count(*) FILTER (isodow(air_date) = 6) AS sat,
       count(*) FILTER (isodow(air_date) = 7) AS sun,
       count(*) AS spots, sum(length_s)::BIGINT AS aired_s, sum(gross_rate) AS gross,
       coalesce(string_agg(DISTINCT media, ',' ORDER BY media), '') AS media_codes
FROM billed_spots
WHERE affidavit = 'Y' AND air_date IS NOT NULL
GROUP BY ALL
