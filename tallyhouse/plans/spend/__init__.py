"""Analyses of spend trends over time and spend distribution across companies."""
