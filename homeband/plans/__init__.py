"""End-to-end batch jobs. Each takes input and output paths, writes its tables and returns them by name."""
