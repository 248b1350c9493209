"""Batch entry points that write their results to output directories."""
