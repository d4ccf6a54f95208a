"""Readers for event logs in files, exports and databases, and writers for job results."""
