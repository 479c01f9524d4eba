"""Readers and writers of landed data and managed tables."""
