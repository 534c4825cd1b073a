"""PySpark clickstream ingestion, reporting and preference scoring for a movie service."""

from reeltrail.schemas import ACTIVITY, INTERACTION, EventKind

__all__ = ["ACTIVITY", "INTERACTION", "EventKind"]
