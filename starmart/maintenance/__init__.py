"""Incremental table maintenance for new loads, corrections and amendments."""
