"""Readers for document store tables and exports, saved CRM responses and CSV files."""
