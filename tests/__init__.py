"""Tests for the stampcard library."""
