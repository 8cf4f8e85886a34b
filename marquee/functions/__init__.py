"""Column expressions for cleaning, casting and parsing individual values."""
