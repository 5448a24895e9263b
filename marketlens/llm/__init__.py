"""Operators that turn raw web documents into language-model training data.

Each module holds one operator and works on any DataFrame that has an id and a
text column; ``queries`` applies them to the ``documents``, ``labels``,
``benchmark`` and ``pages`` tables of an input folder.
"""
