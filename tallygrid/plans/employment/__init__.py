"""The monthly county labor report."""
