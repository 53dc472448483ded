"""Column expressions. Each function builds a Column without triggering a Spark job."""
