"""Readers and writers: table folders, raw CSV lines, saved datasets, job outputs."""
