"""Readers of the landed inputs and writers of result tables and files."""
