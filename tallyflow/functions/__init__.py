"""Column-level building blocks: text, hex, timestamps and JSON payload parsing."""
