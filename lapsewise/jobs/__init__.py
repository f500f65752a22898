"""Batch jobs that read inputs and write results to an output directory."""
