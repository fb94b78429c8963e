"""Analyses of films, ratings and people beyond the three standard reports."""
