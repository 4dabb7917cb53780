"""Reading raw tables and landing incoming feed data."""
