"""DataFrame transformations that make up the report pipeline."""
