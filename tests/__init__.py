"""Test suite for rollbook."""
