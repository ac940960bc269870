"""Batch jobs that read inputs, apply the operators, and validate and publish the results."""
