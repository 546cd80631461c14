"""Output sinks: the console, append-only folders and versioned tables."""
