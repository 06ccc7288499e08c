"""County, state and ZIP code dimensions used to join the feeds."""
