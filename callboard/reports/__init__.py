"""Reports over the full history: data missed by polling, poll tuning and dispatch performance."""
