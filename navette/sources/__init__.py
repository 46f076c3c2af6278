"""Sources and sinks: source tables, stored collections, JSON backups, CSV results."""
