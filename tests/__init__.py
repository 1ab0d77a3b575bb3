"""Test suite for reelrank."""
