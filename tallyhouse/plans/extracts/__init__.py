"""Standalone extracts of the intermediate views used to build the reports.

Use them to trace a reported figure through each transformation step.
"""
