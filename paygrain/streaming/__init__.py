"""Structured Streaming jobs that incrementally update stored tables as payroll data arrives."""
