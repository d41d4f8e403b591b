"""Text corpus preprocessing for language model training.

Each operator takes DataFrames and returns a DataFrame, and documents how it handles nulls,
duplicate rows and other edge cases. Two rules apply to all operators: empty input produces empty
output, and extra input columns are never read. When extra columns are passed through, an output
column overwrites any input column with the same name.
"""
