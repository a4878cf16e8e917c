"""Per-phone metrics and contact status derived from call and chat history."""
