"""DataFrame transformations used to build the ledgers."""
