"""Declared schemas, readers, sinks and the monthly landing of source files."""
