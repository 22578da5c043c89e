"""Idempotent batch jobs that read from one location and write to another."""
