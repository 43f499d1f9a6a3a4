"""The arithmetic that a task applies to one batch of examples."""
