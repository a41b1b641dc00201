-- uses: delivery_outlines
SELECT source_file, agency, client FROM delivery_outlines WHERE age = 1
