SELECT * EXCLUDE (texts) FROM checked_lines WHERE reason IS NOT NULL
