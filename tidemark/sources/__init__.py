"""Readers and writers for the engine's tables: captures, listing feeds, runs, state and catalog."""
