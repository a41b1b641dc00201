-- The landed spots as they are billed now.
-- uses: priced_rows
SELECT * FROM priced_rows WHERE delivery_id IS NULL AND age = 1
