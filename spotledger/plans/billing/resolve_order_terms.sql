-- uses: resolved_entries
SELECT * EXCLUDE (entered_at, age, turn) FROM resolved_entries WHERE age = 1
