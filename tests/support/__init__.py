"""Helpers for building synthetic test data and comparing results."""
