"""Spark jobs for a clinic's booking, billing, patient-record and log processing."""

__version__ = "0.1.0"
