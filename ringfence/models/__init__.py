"""Models trained on historical data to replace the static rules or rank their output."""
