"""Operators that prepare text, vectors and web pages as training data.

Each module holds one operator with a general interface of its own;
``queries`` applies them to the stored tables. Nothing outside this package
imports it.
"""
