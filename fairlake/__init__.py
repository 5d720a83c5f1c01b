"""Prepare census records on Spark and measure how imbalanced data biases a classifier."""

from fairlake.session import build_session
from fairlake.sources.lake import Lake
from fairlake.sources.tables import Storage

__all__ = ["Lake", "Storage", "build_session"]
