"""Scoring, forecasting and segmentation models.

Features are built with DataFrames and models are fitted with Spark ML or from aggregates, so
only coefficients and counts are collected to the driver.
"""
