"""Batch jobs that load filings from the landing folder into the warehouse and build reports."""
