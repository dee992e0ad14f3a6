"""Column expressions for date arithmetic, numeric calculations and raw string parsing."""
