"""Tests for the corpus operators. All texts, chats and pages are synthetic."""
