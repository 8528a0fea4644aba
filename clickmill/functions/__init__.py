"""Column expressions for timestamps, delimited text, JSON payloads and coordinates."""
