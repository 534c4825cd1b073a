"""DataFrame-to-DataFrame transformations that don't depend on storage paths or wall-clock time."""
