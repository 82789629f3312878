"""Readers for the four input tables, landed files and boundary features; report sinks."""
