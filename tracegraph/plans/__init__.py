"""Whole jobs composed from the operators, and the named queries built on them."""
