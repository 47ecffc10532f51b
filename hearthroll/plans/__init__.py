"""End-to-end batch jobs, from inputs to published output."""
