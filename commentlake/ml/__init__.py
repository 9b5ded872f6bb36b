"""Features, sentiment models and their evaluation."""
