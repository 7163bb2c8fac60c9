"""DataFrame transformations: ledger business rules and reusable skew-tolerant operators."""
