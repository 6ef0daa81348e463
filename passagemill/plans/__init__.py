"""Query plan utilities that bound resource usage: size checks, skew handling and checkpoints."""
