"""Operators that turn raw documents, pages and dialogues into language-model training data."""
