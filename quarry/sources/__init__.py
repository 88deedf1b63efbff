"""Readers, sinks and committed-run tables."""
