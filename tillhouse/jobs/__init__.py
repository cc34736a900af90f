"""Batch jobs that load and maintain a lake. Each job is logged and safe to rerun."""
