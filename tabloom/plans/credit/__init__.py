"""Predict credit default risk for loan applications."""
