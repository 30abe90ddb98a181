"""Operators that turn raw text documents into training data.

Each module holds one operator over a DataFrame of documents; ``jobs`` applies
them to the tables of a data folder. Nothing else in the library imports this
package.
"""
