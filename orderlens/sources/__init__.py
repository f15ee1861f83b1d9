"""Data I/O: table schemas, export parsing, output directories and tables that support upserts."""
