"""Sources and sinks: landed CSV extracts stored as line tables, and CSV files."""
