"""Price checks and the history of rent changes."""
