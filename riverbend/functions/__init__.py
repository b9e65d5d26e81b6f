"""Column helpers: tokenizers, string, integer, time and collection columns, and
user functions registered for SQL."""
