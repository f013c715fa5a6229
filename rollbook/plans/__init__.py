"""Business rules for the college database, expressed as DataFrame transformations."""
