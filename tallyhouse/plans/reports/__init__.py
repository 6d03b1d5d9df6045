"""Scheduled reports built and published by the reporting job."""
