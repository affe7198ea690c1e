"""Column expressions: Brazilian numbers, dates, CSV text, HTML tables and object keys."""
