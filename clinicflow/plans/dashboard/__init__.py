"""Dashboard metrics and historical analysis of the results topic."""
