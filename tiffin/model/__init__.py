"""Entity, field and table definitions."""
