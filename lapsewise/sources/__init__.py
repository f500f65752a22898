"""Readers and writers: tables, CSV exports, result files and shared scratch space."""
