"""Orders, revenue and subscribers."""
