"""Keeping reports current as feed loads arrive, and loading the feed incrementally."""
