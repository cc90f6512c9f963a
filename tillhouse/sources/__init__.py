"""Readers and writers for source extracts, incoming review files and warehouse tables."""
