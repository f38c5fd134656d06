"""Named jobs over the input tables."""
