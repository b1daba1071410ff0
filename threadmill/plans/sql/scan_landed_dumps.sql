SELECT * EXCLUDE (line_id) FROM dumped_submissions
