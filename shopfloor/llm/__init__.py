"""Operators for preparing LLM training data from a raw corpus. The rest of the library does not depend on them."""
