"""Readers and writers for the landing folder, stored tables and exports."""
