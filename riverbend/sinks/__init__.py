"""Writers: text and headerless CSV files, declared tables, keyed tables with
idempotent merges, message logs, JDBC appends and list-store pushes."""
