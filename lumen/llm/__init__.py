"""Operators for preparing language-model training text: deduplication, scoring, filtering, mixing, token output.

Each module holds one operator and the job that applies it to a folder of tables. Texts are read whole. A null
text counts as an empty one unless a docstring says otherwise.
"""
