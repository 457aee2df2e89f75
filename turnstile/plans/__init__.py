"""Plans: staging, warehouse, revenue analytics, audits and the revenue model."""
