"""Exact substring deduplication: remove long repeated strings from a corpus with a suffix array."""
