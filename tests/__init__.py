"""Test suite for airloom."""
