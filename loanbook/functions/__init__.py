"""Column expressions for text, dates and money, implemented with built-in Spark functions only."""
