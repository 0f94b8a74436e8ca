"""oddsmith: compare probability estimates of the same events across sources on Spark.

Prediction-market prices, bookmaker odds, opinion polls and forecast models are read
from landed feeds, normalised to a common ``(contest, side)`` key, reduced to their
latest observation and joined into a comparison report, then scored against
certified results. Every step is a DataFrame transformation planned by Catalyst.
"""

from oddsmith.config import ElectionPreset, DEFAULT_PRESET

__all__ = ["ElectionPreset", "DEFAULT_PRESET"]
