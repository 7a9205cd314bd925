"""Column functions and reusable DataFrame building blocks."""
