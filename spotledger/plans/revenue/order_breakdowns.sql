-- uses: billed_spots
SELECT source_file, dimension, label, count(*) AS spots,
       row_number() OVER (PARTITION BY source_file, dimension ORDER BY count(*) DESC, label) AS label_rank
FROM (SELECT source_file, market, media, program, dayname(air_date) AS weekday FROM billed_spots)
     UNPIVOT (label FOR dimension IN (market, media, program, weekday))
GROUP BY source_file, dimension, label
