"""End-to-end jobs that derive the ledgers and keep the stored books up to date."""
