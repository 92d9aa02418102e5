"""Sources and sinks: input tables, the ledger, the store of raw files."""
