"""Logical plans of the pipeline: Silver builds, Gold models, reports, checks."""
