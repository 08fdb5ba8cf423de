"""DataFrame operators: manifest filters, triage, promotion, ledger, validation, routing."""
