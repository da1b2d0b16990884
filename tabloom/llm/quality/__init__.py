"""Text quality classification using a small set of learned, interpretable rules."""
