WITH decoded AS (
    SELECT sheet_file, row_no,
           [round(if(abs(day) < 10000, day, NULL) * 86400)::BIGINT FOR day IN [time_in, time_out, spot_length]] AS s
    FROM sheet_rows
)
SELECT sheet_file, row_no, coalesce(s[1], 0) AS in_s, coalesce(s[2], 0) AS out_s, coalesce(s[3], 0) AS length_s,
       s[2] - s[1] + if(s[2] < s[1], 86400, 0) AS block_s
FROM decoded
