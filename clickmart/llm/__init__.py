"""Operators that turn raw text, web pages and vectors into training data for
language models. Nothing outside this package imports it."""
