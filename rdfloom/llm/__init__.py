"""Operators for preparing training text: filtering, de-duplication, mixing, packing, search."""
