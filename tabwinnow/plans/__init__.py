"""Batch jobs that read from input paths, chain operators and write their results to an output folder."""
