"""Jobs that write to the warehouse. Each is logged, is safe to rerun and commits atomically."""
