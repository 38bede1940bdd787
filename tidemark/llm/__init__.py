"""Preparing text for training language models: near-duplicate removal,
decontamination, language identification, mixing, sharding, tokens, search."""
