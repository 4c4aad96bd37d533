"""Storage for job data: shared scratch space and durable output tables that survive an interrupted run."""
