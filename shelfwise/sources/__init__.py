"""Table scans, raw-input readers and idempotent writers."""
