"""Readers and writers for the landed vendor tables and the stage tables."""
