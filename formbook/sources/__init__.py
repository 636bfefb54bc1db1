"""Sources and sinks: raw table folders, fixed-width feed lines, archives, station CSV exports,
JDBC reads, table writes, snapshots and CSV reports."""
