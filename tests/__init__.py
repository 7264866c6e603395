"""Tests for the rollcall package."""
