"""Intermediate stages of the main jobs, runnable on their own to trace unexpected results to source rows."""
