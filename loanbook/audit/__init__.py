"""Audit reports: row-level lineage through staging and detection of anomalous records."""
