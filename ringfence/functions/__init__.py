"""Column expressions. Each takes a column or a column name and returns a column."""
