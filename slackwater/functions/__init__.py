"""Column expressions: event time, temperatures, mergeable measures and text labels."""
