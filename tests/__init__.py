"""Tests for the gridfence package."""
