"""Sources and sinks: delivered CSV files, stored tables and views."""
