"""Operators that prepare web text for language-model training: filtering, de-duplication, mixing and packing."""
