"""Ratings, forecasts and optimisers."""
