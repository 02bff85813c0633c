"""Data-quality reports on source files, staged rows and cleaning results."""
