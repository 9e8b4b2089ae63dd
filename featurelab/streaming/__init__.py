"""Incremental jobs that keep stored tables current."""
