"""Reelyard: profile, clean, reconcile and load messy film data with Spark."""

__version__ = "0.2.0"
