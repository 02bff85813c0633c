SELECT * FROM flagged_lines WHERE is_valid
