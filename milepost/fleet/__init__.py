"""Fleet analytics implemented as DataFrame transformations."""
