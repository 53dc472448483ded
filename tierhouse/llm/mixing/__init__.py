"""Mix corpus sources according to target weights."""
