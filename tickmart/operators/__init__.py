"""DataFrame-to-DataFrame transformations, independent of the data lake's location."""
