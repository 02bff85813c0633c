"""I/O for CSV feeds, CSV exports, stored tables and scratch space."""
