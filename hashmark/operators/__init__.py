"""DataFrame transformations shared across datasets."""
