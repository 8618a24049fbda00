"""Readers that load raw files and tables with explicit schemas."""
