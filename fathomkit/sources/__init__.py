"""Readers and writers: the sensor table, CSV drop files, group configuration."""
