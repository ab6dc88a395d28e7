"""End-to-end workflows composed from sources, operators and models."""
