"""Column expressions for text, JSON, vectors, prompts and judge verdicts."""
