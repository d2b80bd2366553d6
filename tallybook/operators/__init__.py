"""DataFrame transformations that implement the business rules. None of them writes to a table."""
