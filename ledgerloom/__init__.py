"""A layered retail-bank warehouse on PySpark that loads CSV files into raw, staging and report tables."""

__version__ = "0.1.0"
