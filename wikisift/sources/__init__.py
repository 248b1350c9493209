"""Readers, writers and the web service client."""
