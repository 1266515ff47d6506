"""Readers for the input tables and writers that replace outputs atomically."""
