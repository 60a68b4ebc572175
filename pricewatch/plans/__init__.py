"""The daily run and its restarts and backfills, composed from the operators."""
