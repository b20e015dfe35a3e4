"""Readers: stored tables with fixed schemas, and the six landed provider feeds."""
