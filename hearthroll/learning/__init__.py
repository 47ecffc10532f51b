"""Models trained on the exports. Results are deterministic regardless of input partitioning."""
