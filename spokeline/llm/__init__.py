"""Text corpus preparation for language-model training.

Operators take a DataFrame with a ``text`` column (``html`` for pages). Unless their docstrings
say otherwise, they follow these conventions:

- Null text is treated as empty, and text is never truncated.
- Rows are processed independently, so duplicate rows and null or duplicate ids are preserved.
- Other columns pass through. An input column with the same name as an output column is replaced.
- Empty input produces an empty result.
"""
