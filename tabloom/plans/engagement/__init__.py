"""Forecast four daily engagement targets per player from a feed of JSON payloads."""
