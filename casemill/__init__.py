"""Spark jobs that turn nested drug-safety reports into a profiled, model-ready dataset."""

__version__ = "0.1.0"
