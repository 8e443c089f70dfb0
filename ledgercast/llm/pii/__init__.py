"""Detect and redact PII with a span classifier that needs no manual labels."""

from ledgercast.llm.pii.candidates import KINDS, VERIFIED_KINDS
from ledgercast.llm.pii.detection import (
    PiiModel,
    find_personal_data,
    redact_personal_data,
    train_pii_model,
)

__all__ = [
    "KINDS",
    "VERIFIED_KINDS",
    "PiiModel",
    "find_personal_data",
    "redact_personal_data",
    "train_pii_model",
]
