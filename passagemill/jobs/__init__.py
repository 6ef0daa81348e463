"""Job entry points that run a pipeline stage and write its output."""
