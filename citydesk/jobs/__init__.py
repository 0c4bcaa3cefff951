"""Batch jobs that read an input folder and publish tables and models to an output folder."""
