"""Column expressions for trimming payroll text and parsing dollar strings, delimited roles and CSV lines."""
