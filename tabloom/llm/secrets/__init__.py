"""Detection and redaction of passwords, keys and tokens."""
