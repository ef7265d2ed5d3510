"""Readers and writers for input tables, text exports, job outputs and scratch space."""
