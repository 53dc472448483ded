"""Find near-duplicate texts and vectors."""
