"""Census attributes of counties."""
