-- Only net rates make an order fail in one run and not the other, and then it fails in the second.
-- uses: billed_spots, apply_language_overrides
SELECT source_file, row_no, detected_lang AS lang_before, lang AS lang_after,
       exported_rate AS gross_before, gross_rate AS gross_after,
       coalesce(exported_rate * agency_fee, 0)::DECIMAL(32, 16) AS fees_before, broker_fees AS fees_after
FROM billed_spots JOIN apply_language_overrides USING (source_file, row_no)
WHERE detected_lang <> lang OR exported_rate <> gross_rate
