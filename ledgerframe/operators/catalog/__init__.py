"""The constraint catalog: constraint definitions and table dependencies."""
