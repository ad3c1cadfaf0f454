"""Pricing, invoice documents, invoice table maintenance, revenue reports and audits."""
