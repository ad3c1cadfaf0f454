"""Portal accounts and validation of incoming requests."""
