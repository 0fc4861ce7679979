"""Readers and writers for survey files, tables and stored models."""
