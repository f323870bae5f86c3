"""Column expressions for cleaning book data, using only built-in Spark functions (no UDFs)."""
