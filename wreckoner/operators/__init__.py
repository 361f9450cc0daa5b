"""DataFrame transformations and model training operators."""
