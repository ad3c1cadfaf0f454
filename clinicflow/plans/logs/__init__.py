"""Container log processing: entry assembly, classification and reporting."""
