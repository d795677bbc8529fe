"""Skew-tolerant DataFrame operators that stay distributed when one group contains most of the rows."""
