"""Data quality checks that validate files, tables and bundles before publication."""
