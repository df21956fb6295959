"""Sources and sinks: landed feed tables, CSV files, JDBC tables and
immutable numbered snapshots."""
