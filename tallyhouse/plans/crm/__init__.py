"""Analyses comparing CRM client records with billing data.

In this package, ``orgs`` is the result of ``sources.crm.organisations``. A company's CRM record
is the most recently delivered organisation with an exact match on the company id.
"""
