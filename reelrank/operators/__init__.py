"""DataFrame-to-DataFrame operators of the rating service."""
