"""Declared schemas, readers, stored period tables, sinks and checks."""
