"""Export the services' relational tables for analysis."""
