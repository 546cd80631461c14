"""Raw tables, their declared schemas, and parsers for raw text."""
