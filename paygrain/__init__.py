"""Clean, validate, publish and analyse public payroll listings with PySpark."""

__version__ = "0.1.0"
