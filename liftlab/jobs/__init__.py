"""Rerunnable batch jobs that write tables under a caller-specified directory."""
