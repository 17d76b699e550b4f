"""Feature preparation from an input specification, and MLlib model wrappers."""
