"""Streaming jobs. Each resumes from its checkpoint when rerun with the same output directory."""
