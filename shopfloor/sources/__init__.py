"""Sources and sinks: stored tables, delivered CSV files, JSON Lines export,
the date-partitioned log store, versioned outputs and the synthetic generator."""
