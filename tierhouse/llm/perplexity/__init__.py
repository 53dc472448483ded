"""An n-gram language model that is trained, stored and applied as distributed tables."""
