"""Batch jobs. Each takes its inputs and an output folder, and publishes its results there."""
