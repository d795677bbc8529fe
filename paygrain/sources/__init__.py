"""Readers and writers: input tables, CSV files, named tables and keyed stores."""
