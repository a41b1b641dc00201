-- uses: ledger_rows
WITH content AS (
    SELECT *, count(*) OVER (PARTITION BY sheet_file) AS size
    FROM (SELECT DISTINCT sheet_file, to_json((contract, line, spot_no, air_date, market)) AS airing
          FROM ledger_rows
          WHERE line IS NOT NULL AND air_date IS NOT NULL)
)
SELECT a.sheet_file AS sheet_a, b.sheet_file AS sheet_b, count(*) AS shared,
       shared / (a.size + b.size - shared) AS similarity
FROM content a JOIN content b ON a.airing = b.airing AND a.sheet_file < b.sheet_file
GROUP BY a.sheet_file, b.sheet_file, a.size, b.size
HAVING shared * 5 >= (a.size + b.size - shared) * 4
