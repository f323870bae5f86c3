"""Business logic for book data as DataFrame transformations, independent of storage paths."""
