-- The landed rows that are spots.
-- uses: typed_rows
SELECT * FROM typed_rows WHERE delivery_id IS NULL AND drop_reason IS NULL
