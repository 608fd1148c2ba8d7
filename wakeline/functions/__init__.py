"""Column expressions using Spark built-in functions: distances, grids, times, parsing and labels."""
