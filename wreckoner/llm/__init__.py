"""Operators that turn a web crawl into training data for language models.

Each operator takes and returns DataFrames; ``wreckoner.llm.jobs`` applies them to a directory of
tables. Columns added by an operator overwrite input columns of the same name, and all other
columns pass through. Nothing else in Wreckoner depends on this package.
"""
