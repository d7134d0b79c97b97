"""Declared schemas, readers, canonical inputs, loading jobs and table layouts."""
