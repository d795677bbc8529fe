"""Batch jobs that write layers, releases, bundles and reports."""
