"""Operators that prepare text for language-model training: cleaning, de-duplication, tokens and chat."""
