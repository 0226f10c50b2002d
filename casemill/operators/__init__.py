"""DataFrame transformations: flattening, label matching, profiling and checks."""
