"""Tests for the tiffin library."""
