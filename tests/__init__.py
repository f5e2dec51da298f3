"""Tests for the triplake library."""
