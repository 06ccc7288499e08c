"""Hospital and nursing home jobs."""
