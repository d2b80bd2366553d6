"""Load a payment provider's registries and notices, and reconcile them with a shop's bills."""

from tallybook.provider import Provider
from tallybook.sources.books import Books
from tallybook.sources.drop_folder import DropFolder

__all__ = ["Books", "DropFolder", "Provider"]
