"""Reports and analyses implemented as DataFrame transformations.

In each sub-package, the ``queries`` module binds the plans to a directory of input tables, and
the ``sql`` directory holds independent reference queries that the tests compare against.
"""
