"""Readers of the archive's tables and writers of its exports."""
