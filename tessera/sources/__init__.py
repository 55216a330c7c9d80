"""Readers that parse raw text once into typed columns, and the writers."""
