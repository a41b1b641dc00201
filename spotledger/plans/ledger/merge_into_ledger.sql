-- uses: ledger_rows, billed_spots
WITH stored AS (
    SELECT sheet_file, count(*) AS size, sum(gross_rate) AS gross FROM ledger_rows GROUP BY ALL
), built AS (
    SELECT 'processed_' || regexp_replace(source_file, '\.csv$', '') || '.xlsx' AS sheet_file,
           count(*) AS size, sum(gross_rate) AS gross
    FROM billed_spots
    GROUP BY ALL
)
SELECT sheet_file,
       CASE WHEN built.size IS NULL THEN 'kept' WHEN stored.size IS NULL THEN 'inserted' ELSE 'replaced' END AS action,
       coalesce(stored.size, 0) AS rows_before, coalesce(built.size, stored.size) AS rows_after,
       coalesce(built.gross, stored.gross) AS total_gross
FROM stored FULL JOIN built USING (sheet_file)
