"""Batch jobs that read from the given locations, run the operators and publish their outputs."""
