"""Domain-independent DataFrame operators. Chain them with ``DataFrame.transform``."""
