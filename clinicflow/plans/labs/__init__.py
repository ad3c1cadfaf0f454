"""Lab report upload validation and result extraction."""
