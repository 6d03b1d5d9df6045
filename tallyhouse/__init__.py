"""Billing and customer-account analytics for a business-travel agency, on Apache Spark."""

__version__ = "0.1.0"
