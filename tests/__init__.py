"""Tests for the cartatlas library."""
