"""Preparation of training text for language models: one module per operator."""
