"""Batch jobs that load, publish and backfill data, and the pipelines that combine them."""
