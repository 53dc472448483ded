"""Sources and sinks: archives, CSV files, snapshots, catalog tables and SQL databases."""
