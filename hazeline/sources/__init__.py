"""Readers and writers for object stores, bronze files, lake tables, exports and external services."""
