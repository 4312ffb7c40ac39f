"""Prepare wide, imbalanced, labelled tables for machine learning with Spark."""

from tabwinnow.errors import DataError, OutputError
from tabwinnow.layout import Layout

__all__ = ["DataError", "Layout", "OutputError"]
