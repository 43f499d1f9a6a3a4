"""Text corpus preprocessing for language model training.

The operators take any DataFrame, and `jobs` applies them to a directory of input tables. Nothing
else in the library depends on this package.
"""
