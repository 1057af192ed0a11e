"""Fixed-schema readers and writers, typed ingest with quarantine, schema evolution and constraint checks."""
