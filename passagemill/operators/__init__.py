"""DataFrame transformations. They do not write any data except checkpoints."""
