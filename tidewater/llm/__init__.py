"""Preparation of language-model training data: the operators and ready-to-run queries."""
