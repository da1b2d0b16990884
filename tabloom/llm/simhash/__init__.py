"""Near-duplicate detection using SimHash fingerprints."""
