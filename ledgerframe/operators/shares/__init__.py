"""Validate and repair percentage shares of expenses, and allocate amounts by share."""
