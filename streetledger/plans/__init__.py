"""Batch jobs that write tables: loads, the weekly run, history maintenance and publishing."""
