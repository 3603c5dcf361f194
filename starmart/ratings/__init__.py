"""Iterative rating and graph algorithms for teams and players."""
