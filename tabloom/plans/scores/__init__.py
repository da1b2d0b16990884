"""Compare and combine the scores of several models."""
