"""Operators: cleaning chain, summaries, profiles, contracts, history analytics, bars, storage."""
