"""The schemaless patient store: maintenance, lookups, deduplication and care history."""
