"""Payment ledger processing and payment analysis by account, contact and visit."""
