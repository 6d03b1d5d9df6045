"""Document id helpers. Ids are 24 hex digits, stored in lowercase but entered in any case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, raise_error, when

# Anchor with `\z` because `$` would accept a trailing newline.
_DOCUMENT_ID = r"\A[0-9a-fA-F]{24}\z"


def is_document_id(text: Column) -> Column:
    """Return whether a string is exactly 24 hex digits, or null for null input."""
    return text.rlike(_DOCUMENT_ID)


def is_malformed_id(text: Column) -> Column:
    """Return whether an id is present but is not 24 hex digits. A null id is not malformed."""
    return text.isNotNull() & ~is_document_id(text)


def normalize_id(text: Column, strict: bool = False) -> Column:
    """Lowercase an id. A malformed id becomes null, or fails the query if ``strict`` is set."""
    normalized = when(is_document_id(text), lower(text))
    if not strict:
        return normalized
    error_message = concat(lit("Malformed document id: '"), text, lit("'"))
    return normalized.when(text.isNotNull(), raise_error(error_message))
