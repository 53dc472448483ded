"""Classify documents by licence, language, toxicity and quality."""
