"""Column-level building blocks: parsing, text and hashing expressions."""
