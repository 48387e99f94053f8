"""Batch jobs that read from input paths and publish their results to an output directory."""
