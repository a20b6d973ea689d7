"""Column expressions shared by the operators."""

from sluice.functions.json_decode import decode_json_columns
from sluice.functions.scan import Scan, running_scan

__all__ = ["decode_json_columns", "Scan", "running_scan"]
