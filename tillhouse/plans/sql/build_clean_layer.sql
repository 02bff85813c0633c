SELECT * FROM cleaning_counts
