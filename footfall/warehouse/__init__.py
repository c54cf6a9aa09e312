"""The raw event table and the bulk loads that populate it."""
