-- uses: ledger_rows
SELECT market, air_date + (hour // 24)::INT AS load_date, (hour % 24)::INT AS load_hour, count(*) AS spots,
       sum(length_s * (least(in_s + block_s, hour * 3600 + 3600) - greatest(in_s, hour * 3600)) / block_s) AS expected_s
FROM (SELECT *, unnest(range(48)) AS hour FROM ledger_rows)
WHERE air_date IS NOT NULL AND length_s > 0 AND in_s BETWEEN 0 AND 86399 AND block_s BETWEEN 1 AND 86400
  AND hour * 3600 < in_s + block_s AND hour * 3600 + 3600 > in_s
GROUP BY ALL
