"""Operators for preparing language-model training text at corpus scale.

Each module holds one operator with a general interface and the job that applies it
to the stored ``documents`` (or ``pages``) table.
"""
