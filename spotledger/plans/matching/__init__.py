"""Record linkage: near-duplicate sheets, client name variants and orders from the same campaign."""
