"""Detect licences by matching their sentences."""

from ledgercast.llm.licenses.catalogue import CATALOGUE, Catalogue, Rule
from ledgercast.llm.licenses.scan import scan_licenses

__all__ = ["CATALOGUE", "Catalogue", "Rule", "scan_licenses"]
