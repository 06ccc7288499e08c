"""The three published tables that combine the feeds, and views derived from them."""
