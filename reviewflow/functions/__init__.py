"""Column expressions used by the operators: JSON reads, dates, countries."""
