"""Byte-pair encoding and decoding with a published vocabulary."""
