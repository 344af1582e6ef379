"""DataFrame-to-DataFrame transformations of events."""
