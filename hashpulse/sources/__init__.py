"""Explicit schemas and readers for batch and streaming sources."""
