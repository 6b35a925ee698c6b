"""Sources and sinks: source schemas, stored tables, CSV snapshots and JDBC reads."""
