"""Readers: named tables, landed responses, request tables, staged CSV lines
and the executor-side HTTP fetch."""
