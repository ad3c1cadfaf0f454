"""The booking job, the events it publishes and the metrics computed from them."""
