"""Column expressions for timestamps, JSON and CSV parsing, and preference signals."""
