"""Readers and writers for order feed files, raw lines, reports and quarantine folders."""
