"""Operators that prepare web text for training language models.

Each module holds one operator with its own interface; :mod:`shoplens.llm.queries`
applies them to a folder of tables.  Nothing outside this subpackage imports it.
"""
