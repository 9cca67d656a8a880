"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator over a documents-like table and a job that runs
it on a folder of tables. Nothing else in the library depends on this package.
"""
