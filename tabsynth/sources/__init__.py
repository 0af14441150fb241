"""Readers and writers: declared-schema table reads, CSV, JSON and model stores."""
