"""Monthly rents per postal code and home values per county."""
