"""Readers and stagers for raw inputs: JSON lines, CSV lines, label programs, files."""
