"""Load, validate, update and grade course scores with Spark."""

from tallymark.book import Book
from tallymark.model import FLAT, STRICT
from tallymark.sources.store import Store, read_book

__all__ = ["FLAT", "STRICT", "Book", "Store", "read_book"]
