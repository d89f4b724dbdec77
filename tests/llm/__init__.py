"""Tests for the corpus operators. All texts, addresses and chat turns are synthetic."""
