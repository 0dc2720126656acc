"""Operators that prepare training text: quality, duplicates, mixing, packing, sharding, search."""
