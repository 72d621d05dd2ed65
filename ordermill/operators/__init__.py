"""Generic DataFrame operations that stay distributed when keys are skewed."""
