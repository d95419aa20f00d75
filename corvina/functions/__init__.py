"""Column expressions shared by several jobs (pricing, load labels, UTC day,
decimal-comma parsing) and number formatting for messages."""
