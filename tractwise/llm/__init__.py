"""Text corpus preprocessing for language model training.

Every operator takes DataFrames and returns a DataFrame. Operators that score individual texts add
columns to the input, overwriting columns of the same name and passing all others through, so
duplicate rows get identical results and empty input gives empty output. ``queries`` runs each
operator on a directory of tables. Nothing else in the library depends on this package.
"""
