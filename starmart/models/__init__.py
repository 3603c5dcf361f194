"""Forecasting, player similarity and recommendation models trained on historical matches."""
