"""Structured Streaming jobs: incremental upserts of arriving feed files and running bet settlement."""
