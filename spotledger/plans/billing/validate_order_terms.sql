-- uses: checked_entries
SELECT source_file, errors = '' AS is_valid, errors FROM checked_entries WHERE age = 1
