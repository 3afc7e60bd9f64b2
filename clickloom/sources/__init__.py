"""Read and validate input tables, and store and publish results."""
