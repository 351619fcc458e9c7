"""Reports and analyses: read-only functions that take tables and return a DataFrame. Sums keep a decimal type."""
