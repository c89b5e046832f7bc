"""Readers that turn raw inputs into the canonical relations."""
