"""Reports built on the ledgers: replenishment, earnings and anomalies."""
