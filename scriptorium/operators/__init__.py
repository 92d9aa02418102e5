"""DataFrame-to-DataFrame steps over uploads, the store and the ledger."""
