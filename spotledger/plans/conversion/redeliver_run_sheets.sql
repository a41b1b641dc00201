-- uses: build_run_sheet
SELECT source_file, count(*) AS spots, sum(gross_rate)::DECIMAL(38, 10) AS total_gross
FROM build_run_sheet
GROUP BY source_file
