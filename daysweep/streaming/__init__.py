"""Retention for streaming data. Every stream resumes from its checkpoint."""
