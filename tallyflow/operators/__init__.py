"""DataFrame -> DataFrame operators over messages, transactions and side tables."""
