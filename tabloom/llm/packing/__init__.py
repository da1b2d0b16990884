"""Packing of tokenised documents into fixed-size training sequences."""
