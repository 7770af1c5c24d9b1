-- uses: page_entries
SELECT * EXCLUDE (usable) FROM page_entries WHERE usable
