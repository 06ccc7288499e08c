"""Daily mobility reports at country, state and county level."""
