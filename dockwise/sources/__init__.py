"""Readers that turn raw monthly exports into typed trip and snapshot DataFrames."""
