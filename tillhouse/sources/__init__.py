"""Readers and writers: raw feed tables, CSV batches, landing, clean and quarantine tables."""
