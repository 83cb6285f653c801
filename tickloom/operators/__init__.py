"""DataFrame-to-DataFrame transformations that do not reference storage paths."""
