"""Tests for the text operators. All texts, pages, addresses and numbers are synthetic."""
