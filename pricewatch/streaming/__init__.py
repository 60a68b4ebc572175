"""Incremental versions of the jobs over streams of landed rows."""
