"""Process source CSV files through raw, bronze, silver and gold layers on Apache Spark."""

__version__ = "0.1.0"
