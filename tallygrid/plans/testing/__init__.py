"""Daily state and national test results."""
