"""Readers for segment files, zipped segments, manifests, tables and logs."""
