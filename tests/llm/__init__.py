"""Tests for the text operators. All text built by these tests is synthetic."""
