"""Column expressions for money, dates and text, using only built-in Spark functions."""
