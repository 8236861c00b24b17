"""DataFrame transformations. None of them reads a feed or writes a warehouse table."""
