"""Privacy classification of source columns and the columns derived from them."""

from __future__ import annotations

from collections.abc import Iterable
from enum import Enum


class PrivacyClass(Enum):
    """Privacy classes, ordered from most to least restrictive."""

    PERSONAL = "personal"
    # An indirect identifier: it identifies a person only when joined with other data.
    IN_CONTEXT = "personal in context"
    NOT_PERSONAL = "not personal"


# Columns not listed here are never written to an unrestricted table.
COLUMN_CLASSES = {
    "timestamp": PrivacyClass.NOT_PERSONAL,
    "resource_id": PrivacyClass.IN_CONTEXT,
    "user_id": PrivacyClass.PERSONAL,
    "credit_usage": PrivacyClass.NOT_PERSONAL,
    "region": PrivacyClass.NOT_PERSONAL,
    "service_tier": PrivacyClass.NOT_PERSONAL,
    "operation_type": PrivacyClass.NOT_PERSONAL,
    "success": PrivacyClass.NOT_PERSONAL,
    "resource_type": PrivacyClass.NOT_PERSONAL,
    "invoice_id": PrivacyClass.IN_CONTEXT,
    "currency": PrivacyClass.NOT_PERSONAL,
    "year": PrivacyClass.NOT_PERSONAL,
    "month": PrivacyClass.NOT_PERSONAL,
    "day": PrivacyClass.NOT_PERSONAL,
}

IDENTIFIERS = tuple(
    name
    for name, privacy_class in COLUMN_CLASSES.items()
    if privacy_class != PrivacyClass.NOT_PERSONAL
)


def classify_origins(source_columns: Iterable[str]) -> PrivacyClass:
    """Return the strictest class among the source columns. Unknown columns count as personal."""
    source_classes = {
        COLUMN_CLASSES.get(name, PrivacyClass.PERSONAL) for name in source_columns
    }
    return next(
        (c for c in PrivacyClass if c in source_classes), PrivacyClass.NOT_PERSONAL
    )


def is_identifying(source_columns: Iterable[str]) -> bool:
    return classify_origins(source_columns) != PrivacyClass.NOT_PERSONAL
