"""Input readers, report exports and table storage."""
