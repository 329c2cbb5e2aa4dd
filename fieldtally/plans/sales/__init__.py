"""Premium ledger reports, from agent level to branch level."""
