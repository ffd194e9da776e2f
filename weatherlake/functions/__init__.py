"""Column expressions: temperatures, clock readings, ids, JSON fields, text and exact means."""
