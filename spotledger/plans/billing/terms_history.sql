-- uses: resolved_entries
WITH changes AS (
    SELECT *, to_json((is_preset, sales_person, billing_type, revenue_type, agency_flag, agency_fee, affidavit,
                       estimate, contract)) AS terms
    FROM resolved_entries
    QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY source_file ORDER BY turn)
)
SELECT source_file, row_number() OVER in_turn AS version_no, entry_id, entered_at AS valid_from,
       lead(entered_at) OVER in_turn AS valid_to,
       is_preset, sales_person, billing_type, revenue_type, agency_flag, agency_fee, affidavit, estimate, contract
FROM changes
WINDOW in_turn AS (PARTITION BY source_file ORDER BY turn)
