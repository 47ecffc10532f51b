"""Building blocks that stay balanced when one key holds much of the data, and that survive lost executors."""
