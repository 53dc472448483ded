"""Tokenize texts and store the token ids for training."""
