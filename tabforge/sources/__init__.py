"""Readers and writers: project tables, header CSV, file manifests, models."""
